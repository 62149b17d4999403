"""Training and scoring for the three candidate classifiers, each bundled with its encoding."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.models import newton
from riskframe.models.boosting import BinnedBoosting
from riskframe.models.encoding import VECTOR, Encoding
from riskframe.models.forest import BinnedForest
from riskframe.models.trees import Ensemble
from riskframe.operators.splitting import TEST, with_train_test_split
from riskframe.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskframe.session import run_in_parallel
from riskframe.sources.scratch import checkpoint, stage
from riskframe.sources.workspace import Workspace

log = logging.getLogger(__name__)

LOGISTIC = "logistic"
RANDOM_FOREST = "random_forest"
TREE_BOOSTING = "tree_boosting"

_MODEL_TYPES = {
    LOGISTIC: LogisticRegressionModel,
    RANDOM_FOREST: RandomForestClassificationModel,
    TREE_BOOSTING: GBTClassificationModel,
}
_COLUMNS = {"featuresCol": VECTOR, "labelCol": "label", "weightCol": "weight"}

# Training makes many passes over the data. Scheduling overhead dominates smaller tasks, and larger
# ones do not fit in memory once binned. The random forest has a lower minimum because it processes
# every row once per tree.
_MIN_TASK_ROWS = 10_000
_MIN_FOREST_TASK_ROWS = 1_000
_MAX_TASK_ROWS = 500_000

# Tasks per wave: 12 evenly sized tasks fully utilize 2, 3, 4, 6 or 12 cores.
_WAVE = 12

# Newton's method and binned trees do far less work per row than MLlib, but they use Python workers
# and dense aggregates, so they only pay off on long, narrow datasets.
_MIN_LONG_ROWS, _MAX_NARROW_WIDTH = 100_000, 500


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for the candidate classifiers.

    By default, every model is fitted on all training rows. MLlib's random forest caches about
    8 bytes per row per tree; to limit memory use, set `max_tree_rows` to fit both tree models on a
    sample of that size.
    """

    seed: int = 42
    penalty: float = 1.0
    max_iterations: int = 1000
    forest_trees: int = 200
    forest_depth: int = 12
    forest_min_leaf: int = 20
    boosting_trees: int = 300
    boosting_depth: int = 6
    boosting_step: float = 0.3
    boosting_min_leaf: int = 100
    boosting_bins: int = 32
    max_tree_rows: int | None = None


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows (id, label and features) with their encoding and class counts."""

    encoding: Encoding
    rows: DataFrame
    negatives: int
    positives: int

    @classmethod
    def of(cls, train_df: DataFrame, encoding: Encoding | None = None) -> "TrainingSet":
        """Build a training set, fitting an encoding on `train_df` if none is provided."""
        counts = dict(train_df.groupBy("label").count().collect())
        if counts.keys() != {0, 1}:
            raise UnusableDataError(
                f"training needs both labels, but the counts are {counts}"
            )
        encoding = encoding or Encoding.fit(
            train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES
        )
        return cls(encoding, train_df, counts[0], counts[1])

    def at_most(self, rows: int | None, seed: int) -> "TrainingSet":
        """Return a deterministic stratified sample of up to `rows` rows with the same encoding."""
        row_count = self.negatives + self.positives
        if rows is None or rows >= row_count:
            return self
        log.info("fitting on a sample of %d of the %d training rows", rows, row_count)
        split_df = with_train_test_split(
            self.rows, "id", "label", Fraction(rows) / row_count, seed
        )
        return self.of(
            stage(split_df.filter(F.col("side") == TEST), "sample"), self.encoding
        )

    def balanced_weights(self) -> tuple[float, float]:
        """Return weights for labels 0 and 1 that balance the classes and average 1 per row."""
        weight_per_class = (self.negatives + self.positives) / 2
        return weight_per_class / self.negatives, weight_per_class / self.positives

    def vectors(self) -> DataFrame:
        """Return labels and feature vectors, coalescing small partitions without a shuffle."""
        encoded_df = self.encoding.with_vector(self.rows).select("label", VECTOR)
        return encoded_df.coalesce(self.tasks())

    def placed_vectors(self, num_tasks: int | None = None) -> DataFrame:
        """Like `vectors`, but hash-partitioned by id, sorted within partitions and checkpointed.

        Tree models sample per partition. The partition count depends only on the row count, so a
        given seed produces the same model on any cluster and after an executor failure.
        """
        num_tasks = num_tasks or self.tasks()
        df = self.encoding.with_vector(self.rows).select("id", "label", VECTOR)
        return checkpoint(
            df.repartition(num_tasks, "id").sortWithinPartitions("id").drop("id")
        )

    def placed_positions(self, num_tasks: int) -> DataFrame:
        """Return id, label and `Encoding.positions`, hash-partitioned by id and checkpointed."""
        indexed_df = self.encoding.positions(self.rows, "id", "label")
        return checkpoint(indexed_df.repartition(num_tasks, "id"))

    def is_long_and_narrow(self) -> bool:
        is_long = self.negatives + self.positives >= _MIN_LONG_ROWS
        return is_long and self.encoding.width() <= _MAX_NARROW_WIDTH

    def tasks(self, min_rows_per_task: int = _MIN_TASK_ROWS) -> int:
        """Return the number of tasks to use for one pass over the data."""
        row_count = self.negatives + self.positives
        return math.ceil(
            max(math.sqrt(row_count / min_rows_per_task), row_count / _MAX_TASK_ROWS)
        )

    def boosting_tasks(self) -> int:
        """Return the task count for boosting, rounded up to full waves for large datasets.

        Every tree level waits for its last task, so a partial wave would leave cores idle.
        """
        num_tasks = self.tasks()
        return (
            num_tasks
            if num_tasks <= _WAVE // 2
            else _WAVE * math.ceil(num_tasks / _WAVE)
        )

    def whole_waves(self) -> int:
        """Return the smallest multiple of `_WAVE` that keeps tasks within `_MAX_TASK_ROWS`."""
        return _WAVE * math.ceil(
            (self.negatives + self.positives) / (_WAVE * _MAX_TASK_ROWS)
        )


@dataclass(frozen=True)
class Classifier:
    name: str
    encoding: Encoding
    model: ProbabilisticClassificationModel | Ensemble

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "Classifier":
        folder = Workspace(workspace.spark, workspace.require(name, "the train stage"))
        if Ensemble.is_saved(folder, "model"):
            model = Ensemble.load(folder, "model")
        else:
            model = _MODEL_TYPES[name].load(folder.path("model"))
        return cls(name, Encoding.load(folder.folder("encoding")), model)

    def save(self, workspace: Workspace) -> None:
        folder = workspace.folder(self.name)
        if isinstance(self.model, Ensemble):
            self.model.save(folder, "model")
        else:
            self.model.write().overwrite().save(folder.claim("model"))
        self.encoding.save(folder.folder("encoding"))
        workspace.mark_complete(self.name)

    def coefficients(self) -> list[tuple[str, str, float]]:
        """Return (feature, category, weight) for each encoded column of a logistic model."""
        weights = self.model.coefficients.toArray().tolist()
        return [
            (*column, weight)
            for column, weight in zip(self.encoding.columns(), weights)
        ]

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column with the predicted probability of label 1."""
        input_df = df.withColumn("_given", F.struct("*"))
        if isinstance(self.model, Ensemble):
            probability = self.model.probability()
        elif self.name == LOGISTIC and self.encoding.width() <= _MAX_NARROW_WIDTH:
            # Computing the dot product directly is much cheaper than assembling a vector per row.
            dot_product = self.encoding.weighted_sum(
                self.model.coefficients.toArray().tolist()
            )
            probability = 1 - 1 / (1 + F.exp(dot_product + self.model.intercept))
        else:
            return self.score(self.encoding.with_vector(input_df), "_given.*")
        indexed_df = self.encoding.positions(input_df, "_given")
        return indexed_df.select("_given.*", probability.alias("probability"))

    def score(self, encoded_df: DataFrame, *kept: str) -> DataFrame:
        """Score encoded rows with an MLlib model and return `kept` columns plus `probability`."""
        scored_df = self.model.transform(encoded_df)
        return scored_df.select(
            *kept, vector_to_array("probability")[1].alias("probability")
        )


def fit_logistic(
    data: TrainingSet,
    settings: Settings = DEFAULT_SETTINGS,
    weights: tuple[float, float] | None = None,
) -> Classifier:
    """Fit an L2-regularized logistic regression, using balanced class weights by default."""
    return fit_logistic_models(data, [weights or data.balanced_weights()], settings)[0]


def fit_logistic_models(
    data: TrainingSet,
    weightings: Sequence[tuple[float, float]],
    settings: Settings = DEFAULT_SETTINGS,
) -> list[Classifier]:
    """Fit one L2-regularized logistic regression per (negative, positive) class weight pair.

    The objective is the weighted sum of log losses plus penalty / 2 times the sum of squared
    coefficients. Long, narrow datasets use Newton's method, which converges in a few passes shared
    by all weightings. Other datasets use MLlib's L-BFGS.
    """
    # Disable category pairing: unlike a tree, a linear model needs one column per category.
    data = (
        replace(data, encoding=replace(data.encoding, pairs={}))
        if data.encoding.pairs
        else data
    )
    solver = _fit_newton if data.is_long_and_narrow() else _fit_lbfgs
    fits = solver(data, weightings, settings)
    for _, iterations in fits:
        if iterations < settings.max_iterations:
            log.info("the logistic fit converged after %d iterations", iterations)
        else:
            log.warning(
                "the logistic fit did not converge within %d iterations", iterations
            )
    return [Classifier(LOGISTIC, data.encoding, model) for model, _ in fits]


def fit_random_forest(
    data: TrainingSet, settings: Settings = DEFAULT_SETTINGS
) -> Classifier:
    """Fit a class-balanced random forest, using `BinnedForest` for long, narrow datasets."""
    data = data.at_most(settings.max_tree_rows, settings.seed)
    use_binned = data.is_long_and_narrow()
    estimator = (BinnedForest if use_binned else RandomForestClassifier)(
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        minInstancesPerNode=settings.forest_min_leaf,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
        cacheNodeIds=True,
        **_COLUMNS,
    )
    if use_binned:
        train_df = data.placed_positions(data.whole_waves())
    else:
        train_df = data.placed_vectors(data.tasks(_MIN_FOREST_TASK_ROWS))
    model = estimator.fit(_with_class_weights(train_df, *data.balanced_weights()))
    return Classifier(RANDOM_FOREST, data.encoding, model)


def fit_boosted_trees(
    data: TrainingSet, settings: Settings = DEFAULT_SETTINGS
) -> Classifier:
    """Fit gradient-boosted trees with log loss, upweighting label 1 to balance the classes.

    MLlib does not regularize leaf values, so only the minimum leaf size prevents overfitting to
    individual loans. It truncates lineage across iterations by checkpointing to the shared
    directory. Every tree level scans all columns of all rows, so categories are paired to reduce
    the column count. Long, narrow datasets use `BinnedBoosting`, which is much cheaper.
    """
    row_count = data.negatives + data.positives
    data = data.at_most(settings.max_tree_rows, settings.seed)
    use_binned = data.is_long_and_narrow()
    estimator = (BinnedBoosting if use_binned else GBTClassifier)(
        maxIter=settings.boosting_trees,
        maxDepth=settings.boosting_depth,
        stepSize=settings.boosting_step,
        minInstancesPerNode=settings.boosting_min_leaf,
        maxBins=settings.boosting_bins,
        seed=settings.seed,
        **_COLUMNS,
    )
    if use_binned:
        train_df = data.placed_positions(data.boosting_tasks())
    else:
        data = replace(data, encoding=data.encoding.paired(row_count))
        train_df = data.placed_vectors(data.boosting_tasks())
    model = estimator.fit(
        _with_class_weights(train_df, 1, data.negatives / data.positives)
    )
    return Classifier(TREE_BOOSTING, data.encoding, model)


TRAINERS = {
    LOGISTIC: fit_logistic,
    RANDOM_FOREST: fit_random_forest,
    TREE_BOOSTING: fit_boosted_trees,
}


def _fit_lbfgs(
    data: TrainingSet, weightings: Sequence[tuple[float, float]], settings: Settings
) -> list[tuple[LogisticRegressionModel, int]]:
    """Fit with L-BFGS, dividing the penalty by the total weight because MLlib averages the loss."""
    df = data.vectors() if len(weightings) == 1 else data.placed_vectors()

    def fit(
        neg_weight: float, pos_weight: float
    ) -> tuple[LogisticRegressionModel, int]:
        model = LogisticRegression(
            regParam=settings.penalty
            / (neg_weight * data.negatives + pos_weight * data.positives),
            standardization=False,
            maxIter=settings.max_iterations,
            **_COLUMNS,
        ).fit(_with_class_weights(df, neg_weight, pos_weight))
        return model, model.summary.totalIterations

    return run_in_parallel(
        df.sparkSession, [partial(fit, *weights) for weights in weightings]
    )


def _fit_newton(
    data: TrainingSet, weightings: Sequence[tuple[float, float]], settings: Settings
) -> list[tuple[LogisticRegressionModel, int]]:
    """Fit with Newton's method and wrap the coefficients in MLlib models for saving and scoring."""

    def build_model(*coefficients: float) -> LogisticRegressionModel:
        return LogisticRegressionModel._create_from_java_class(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            LogisticRegression().uid,
            Vectors.dense(coefficients[:-1]),
            coefficients[-1],
        ).setFeaturesCol(VECTOR)

    train_df = stage(data.encoding.positions(data.rows, "label"), "inputs")
    width = data.encoding.width()
    fits = newton.minimize(
        train_df, width, weightings, settings.penalty, settings.max_iterations
    )
    return [(build_model(*fit.coefficients.tolist()), fit.iterations) for fit in fits]


def _with_class_weights(
    df: DataFrame, neg_weight: float, pos_weight: float
) -> DataFrame:
    weight = F.when(F.col("label") == 1, float(pos_weight)).otherwise(float(neg_weight))
    return df.withColumn("weight", weight)
