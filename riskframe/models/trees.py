"""Histogram-based decision trees, shared by the random forest and boosting on large tables.

Spark caches the binned rows in blocks, at one byte per row and feature. Trees grow level by level:
each task aggregates the left side of every candidate split, and only those sums are exchanged.

Training data has id, label, a class weight, and the features as encoded by `Encoding.positions`.
As in MLlib, a split either thresholds a numeric feature at a bin edge or separates one category
from the rest.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import Workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows in bins `low` to `low + span` go to node `child`, and all others to `child + 1`.
# A leaf spans all bins and is its own child. `column` indexes the one-hot encoded features:
# one column per numeric feature and one per category.
_CONDITION_FIELDS = [("feature", "i4"), ("low", "i4"), ("span", "i4")]
SPLIT_DTYPE = np.dtype([*_CONDITION_FIELDS, ("column", "i4")])
NODE_DTYPE = np.dtype(
    [*_CONDITION_FIELDS, ("child", "i4"), ("depth", "i4"), ("value", "f8")]
)

_BINS_METADATA = "_bins"

# Differences between means below this threshold are treated as rounding error.
_MIN_GAP = 1e-9

# Up to this many nodes, evaluating every condition on all rows is cheaper than per-row lookups.
_MAX_SMALL_TREE = 127


@dataclass(frozen=True)
class Binning:
    """Upper bin edges per feature, the resulting candidate splits, and the class weights."""

    edges: dict[str, list[float]]
    splits: np.ndarray
    width: int
    weights: np.ndarray
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, max_bins: int, seed: int) -> "Binning":
        """Fit one bin per category, and numeric bins as MLlib does, from about 10,000 rows."""
        dtypes = dict(df.drop("id", "label", "weight").dtypes)
        category_sets = [
            F.collect_set(name).alias(name) for name in dtypes if dtypes[name] == "int"
        ]
        weights = [
            F.max(F.when(F.col("label") == label, F.col("weight"))) for label in (0, 1)
        ]
        stats = df.agg(F.count("*"), *weights, *category_sets).first()
        is_sampled = F.pmod(F.hash("id", F.lit(seed)), F.lit(stats[0])) < max(
            max_bins * max_bins, 10_000
        )
        sample = df.filter(is_sampled).toArrow().sort_by("id")
        edges, columns = {}, []
        for feature, (name, dtype) in enumerate(dtypes.items()):
            if dtype == "int":
                categories = sorted(code for code in stats[name] if code >= 0)
                edges[name] = sorted(
                    {code + offset for code in categories for offset in (-0.5, 0.5)}
                )
                columns += [
                    [(feature, low, 0)]
                    for low in np.searchsorted(edges[name], categories)
                ]
            else:
                edges[name] = _compute_bin_edges(
                    sample[name].to_numpy(), sample["weight"].to_numpy(), max_bins
                )
                columns.append([(feature, 0, span) for span in range(len(edges[name]))])
        splits = [
            (*condition, column)
            for column, conditions in enumerate(columns)
            for condition in conditions
        ]
        return cls(
            edges,
            np.array(splits, SPLIT_DTYPE),
            len(columns),
            np.array(stats[1:3]),
            stats[0],
        )

    @property
    def most_bins(self) -> int:
        return 1 + max(map(len, self.edges.values()))

    def blocks(self, df: DataFrame, block_size: int) -> RDD:
        """Return blocks of about `block_size` rows as (feature-major bins, labels, hashed ids)."""
        edges = self.edges
        dtype = np.min_scalar_type(self.most_bins - 1)

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features, labels, hashes = batch.columns
                arrays = (
                    assign_bins(features, edges),
                    labels.to_numpy(),
                    hashes.to_numpy(),
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], ["bins", "label", "id"]
                )

        def build_block(chunks: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            bins, labels, hashes = zip(*chunks)
            return (
                np.hstack(
                    [
                        np.frombuffer(chunk, dtype).reshape(len(edges), -1)
                        for chunk in bins
                    ]
                ),
                np.frombuffer(b"".join(labels), np.int8),
                np.frombuffer(b"".join(hashes), np.uint64),
            )

        def iter_blocks(chunks: Iterator) -> Iterator[tuple]:
            buffer = []
            for chunk in chunks:
                buffer.append(chunk)
                if sum(len(buffered.label) for buffered in buffer) >= block_size:
                    yield build_block(buffer)
                    buffer = []
            if buffer:
                yield build_block(buffer)

        df = df.select(
            pack_features(edges), F.col("label").cast("byte"), F.xxhash64("id")
        )
        df = df.toDF("features", "label", "id")
        chunks = df.mapInArrow(
            serialize_batches, "bins binary, label binary, id binary"
        )
        return chunks.rdd.mapPartitions(iter_blocks)


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose leaf values sum to the positive-class probability or its log odds."""

    edges: dict[str, list[float]]
    trees: Sequence[np.ndarray]
    gives_log_odds: bool

    @staticmethod
    def is_saved(workspace: Workspace, name: str) -> bool:
        return workspace.folder(name).has_document(_BINS_METADATA)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "Ensemble":
        metadata = workspace.folder(name).load_document(
            _BINS_METADATA, "the train stage"
        )
        table = workspace.load(name, "the train stage").toArrow().sort_by("tree")
        fields = zip(*(table[field].to_numpy() for field in NODE_DTYPE.names))
        trees = [
            np.asarray(np.rec.fromarrays(tree, NODE_DTYPE), NODE_DTYPE)
            for tree in fields
        ]
        return cls(dict(metadata["edges"]), trees, metadata["gives_log_odds"])

    def save(self, workspace: Workspace, name: str) -> None:
        """Write one row per tree. Bin edges go in the same folder, so an overwrite replaces both."""
        fields = {
            field: [tree[field].copy() for tree in self.trees]
            for field in NODE_DTYPE.names
        }
        table = pa.table({"tree": np.arange(len(self.trees)), **fields})
        workspace.save(name, workspace.spark.createDataFrame(table))
        metadata = {
            "edges": list(self.edges.items()),
            "gives_log_odds": self.gives_log_odds,
        }
        workspace.folder(name).save_document(_BINS_METADATA, metadata)

    def probability(self) -> Column:
        """Return the positive-class probability for features encoded by `Encoding.positions`."""
        edges = self.edges
        trees = self.trees
        gives_log_odds = self.gives_log_odds

        @F.arrow_udf("double")
        def probability(features: pa.Array) -> pa.Array:
            bins = assign_bins(features, edges)
            total = sum(
                take_unchecked(tree["value"], find_leaves(bins, tree)) for tree in trees
            )
            return pa.array(
                (1 + np.tanh(total / 2)) / 2 if gives_log_odds else total.clip(0, 1)
            )

        return probability(pack_features(edges))


def pack_features(features: Iterable[str]) -> Column:
    """Pack features into one array column, which transfers to Python much faster than many."""
    return F.array(*features).cast("array<double>")


def assign_bins(features: pa.ListArray, edges: dict[str, list[float]]) -> np.ndarray:
    """Return bin indices for the output of `pack_features`, with shape (features, rows)."""
    dtype = np.min_scalar_type(max(map(len, edges.values())))
    values = (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), len(edges))
    )
    return np.array(list(map(np.searchsorted, edges.values(), values.T)), dtype)


def init_tree() -> np.ndarray:
    """Create a tree with a single leaf."""
    return np.array([(0, 0, -1, 0, 0, 0.0)], NODE_DTYPE)


def find_leaves(
    bins: np.ndarray, tree: np.ndarray, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index for each row of a block, or only for `row_indices` if given."""
    depths = tree["depth"]
    start_depth = (
        depths[-1] if len(tree) <= _MAX_SMALL_TREE else depths[_MAX_SMALL_TREE] - 1
    )
    node = _nodes_at_depth(bins, tree, start_depth)
    node = (node if row_indices is None else node.take(row_indices)).astype(int)
    if start_depth == depths[-1]:
        return node
    row_indices = np.arange(bins.shape[1]) if row_indices is None else row_indices
    offset = tree["feature"].astype(int) * bins.shape[1]
    child = tree["child"].astype(int)
    low = tree["low"].astype(bins.dtype)
    span = tree["span"].astype(bins.dtype)
    for _ in range(start_depth, depths[-1]):
        row_bins = take_unchecked(bins, take_unchecked(offset, node) + row_indices)
        node = take_unchecked(child, node) + (
            row_bins - take_unchecked(low, node) > take_unchecked(span, node)
        )
    return node


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take values without the cost of bounds checking. The indices must be valid."""
    return values.take(indices, axis, mode="wrap")


def left_sums(
    histograms: np.ndarray, histogram_indices: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Sum the left-side bins of each split, in the histogram selected by `histogram_indices`."""
    cells = histograms.reshape(-1, *histograms.shape[2:])
    cumulative = histograms.cumsum(axis=1, dtype=histograms.dtype).reshape(cells.shape)
    low = histogram_indices * histograms.shape[1] + splits["low"]
    return take_unchecked(cumulative, low + splits["span"], 0) - take_unchecked(
        cumulative - cells, low, 0
    )


def grow_level(
    tree: np.ndarray,
    totals: np.ndarray,
    nodes: np.ndarray,
    splits: np.ndarray,
    left: np.ndarray,
    min_leaf: int,
) -> np.ndarray:
    """Return the tree with the highest-gain split applied to each last-level node that has one.

    `totals` holds the row count, weight and weighted target sum of each of these nodes. `left`
    holds the same for the left side of each of `splits`, evaluated at the matching entry of `nodes`.
    Gain is the reduction in weighted variance, which is half the Gini impurity for 0/1 targets.
    Nodes with no positive gain remain leaves.
    """
    tree, level_start = tree.copy(), len(tree) - len(totals)
    tree["value"][level_start:] = totals[:, 2] / np.where(totals[:, 0], totals[:, 1], 1)
    right = totals[nodes] - left
    valid = np.flatnonzero(np.minimum(left[:, 0], right[:, 0]) >= min_leaf)
    nodes = nodes[valid]
    left = left[valid]
    right = right[valid]
    means = np.column_stack([left[:, 2] / left[:, 1], right[:, 2] / right[:, 1]])
    gap = np.abs(means[:, 0] - means[:, 1])
    gain = left[:, 1] * right[:, 1] * gap * gap
    max_gain = np.zeros(len(totals))
    np.maximum.at(max_gain, nodes, gain)
    best = np.flatnonzero((gain == max_gain[nodes]) & (gap > _MIN_GAP))
    best = best[np.unique(nodes[best], return_index=True)[1]]

    children = init_tree().repeat(2 * len(best))
    parents = level_start + nodes[best]
    children["child"] = len(tree) + np.arange(len(children))
    children["depth"], children["value"] = tree["depth"][-1] + 1, means[best].ravel()
    tree["child"][parents] = children["child"][::2]
    for name, _ in _CONDITION_FIELDS:
        tree[name][parents] = splits[name][valid[best]]
    return np.concatenate([tree, children])


def _nodes_at_depth(bins: np.ndarray, tree: np.ndarray, depth: int) -> np.ndarray:
    """Return the node each row reaches after `depth` steps. Node indices must fit in a byte."""
    top_nodes = tree[tree["depth"] <= depth].tolist()
    destinations = {}
    for node, (feature, low, span, child, level, _) in reversed(
        list(enumerate(top_nodes))
    ):
        if span < 0 or level == depth:
            destinations[node] = np.array(node, np.uint8)
            continue
        is_right = (bins[feature] - low if low else bins[feature]) > span
        left = destinations.pop(child)
        right = destinations.pop(child + 1)
        destinations[node] = is_right.view(np.uint8)
        if left.ndim or right.ndim:
            destinations[node] *= right - left
        destinations[node] += left
    return np.broadcast_to(destinations[0], bins.shape[1])


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    """Return edges for bins of about equal weight, or all midpoints given few distinct values."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(distinct) <= max_bins:
        return midpoints
    cumulative = np.bincount(inverse, weights).cumsum()
    edges = []
    for midpoint, left_weight, next_left_weight in zip(
        midpoints, cumulative, cumulative[1:]
    ):
        target = cumulative[-1] * (len(edges) + 1) / max_bins
        if abs(left_weight - target) < abs(next_left_weight - target):
            edges.append(midpoint)
    return edges
