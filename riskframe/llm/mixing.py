"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its word count, every document is included twice. The remainder
is sampled by ranking documents on the ratio of random odds to inclusion odds, lowest first. The
sample size is fixed in words, like the targets, so each source is within half a document of its
target. Only ranks and sizes are shuffled, in evenly sized partitions; the full rows are compared
against one cutoff rank per source.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.columns import (
    ROW_COLUMN,
    content_hash,
    pack_rows,
    text_or_empty,
    unpack_rows,
    word_count,
)
from riskframe.llm.stored import materialize
from riskframe.operators.lookups import Measured, measure
from riskframe.operators.ordered import with_row_number, with_running_sums

MAX_COPIES = 3
SEED = 42

_PLAN_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")

_MIN_PREFERENCE = 1e-9

Preference = Callable[[Column], Column]


def prefer_short(size: Column) -> Column:
    """Down-weight long documents so that a few of them cannot exhaust a source's budget."""
    return 1 / F.sqrt(F.greatest(size, F.lit(1)))


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = docs.select("source", F.lit(0).alias("corpus")).distinct()
    numbered = with_row_number(
        sources, ["corpus"], [F.isnull("source"), "source"], "number"
    )
    weight = F.lit([*map(float, pattern)])[
        ((F.col("number") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    preference: Preference = prefer_short,
    seed: int = SEED,
) -> DataFrame:
    """Add the number of `copies` of each document to include. Requires a `source` column.

    The budget is `budget_share` of the total word count, allocated by `weights`, a table of
    `source` and `weight`. Each `target` is capped at `max_copies` times its `source_size`, and the
    excess is redistributed. `size` is a document's word count, and `taken` is the total over its
    copies. `inclusion` is the probability of one copy beyond the guaranteed ones. It is
    proportional to `preference(size)`, which may also read other columns, such as a quality score.
    Probabilities are capped at 1, and the excess is redistributed to the other documents.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    duplicate weights resolve to the maximum. Null or empty text has size 0. Documents without a
    positive preference rank last. The random draw depends only on the seed, id and text, so it is
    deterministic and duplicate rows are kept or dropped together. Empty input gives empty output.
    """
    return unpack_rows(
        _build_mix_plan(docs, weights, budget_share, max_copies, preference, seed),
        *_PLAN_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    preference: Preference = prefer_short,
    seed: int = SEED,
) -> DataFrame:
    """Return each row unchanged, replicated by the number of copies from `plan_mix`."""
    mix_plan = _build_mix_plan(
        docs, weights, budget_share, max_copies, preference, seed
    )
    return unpack_rows(
        mix_plan.select(ROW_COLUMN, F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    preference: Preference,
    seed: int,
) -> DataFrame:
    size = word_count(text_or_empty())
    sampling_weight = F.nanvl(preference(size).cast("double"), F.lit(0.0))
    packed = pack_rows(
        docs,
        source=_source_key(),
        size=size,
        liking=F.greatest(sampling_weight, F.lit(_MIN_PREFERENCE)) / _MIN_PREFERENCE,
        draw=(F.shiftrightunsigned(content_hash(seed), 12) + 0.5) / 2.0**52,
    )
    doc_sizes = materialize(packed.drop(ROW_COLUMN), "sizes")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = measure(
        materialize(
            _with_targets(sources, weights, budget_share, max_copies), "targets"
        )
    )
    sources = measure(materialize(_with_inclusion_scale(sources, doc_sizes), "scales"))

    ranked = _with_pareto_rank(
        sources.onto(doc_sizes, ["source"], spread_by=["draw"])
    ).filter("rest > 0")
    words_by_rank = ranked.groupBy("source", "rest", "rank").agg(
        F.sum("size").alias("words")
    )
    cumulative = with_running_sums(words_by_rank, ["source"], ["rank"], ["words"])
    within_budget = cumulative.filter(
        F.col("words_so_far") - F.col("words") / 2 <= F.col("rest")
    )
    cutoffs = within_budget.groupBy("source").agg(F.max("rank").alias("last_rank"))

    source_plans = measure(
        materialize(sources.rows.join(cutoffs, "source", "left"), "cuts")
    )
    is_sampled = F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False))
    mix_plan = _with_pareto_rank(
        source_plans.onto(packed, ["source"], spread_by=["draw"])
    )
    mix_plan = mix_plan.withColumn("copies", F.col("whole") + is_sampled.cast("int"))
    return mix_plan.withColumn("taken", F.col("copies") * F.col("size"))


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`, split into full copies (`whole`) and remaining words (`rest`).

    Uses water-filling: sources reach their caps in order of limit-to-weight ratio. Assuming the
    first k are capped gives a candidate allocation per unit weight for the remaining sources. The
    correct allocation is the maximum over all k.
    """
    weights = weights.groupBy(_source_key().alias("source")).agg(
        F.max("weight").alias("weight")
    )
    limit, weight = F.col("limit"), F.col("weight")
    sources = sources.join(weights, "source", "left").withColumns(
        {
            "weight": F.greatest(weight.try_cast("decimal(26, 12)"), F.lit(0)),
            "limit": F.col("source_size") * max_copies,
            "corpus": F.lit(0),
        }
    )
    sources = measure(materialize(sources, "sources"), words=F.sum("source_size"))
    eligible = sources.rows.filter(weight > 0).withColumn(
        "room", limit / weight.cast("double")
    )
    eligible = with_running_sums(
        eligible, ["corpus"], ["room", "source"], ["limit", "weight"]
    )
    remaining_words = budget_share * (sources.totals["words"] or 0) - (
        F.col("limit_so_far") - limit
    )
    remaining_weight = (F.col("weight_total") - F.col("weight_so_far") + weight).cast(
        "double"
    )
    words_per_weight = (
        eligible.select(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )

    target = F.least(limit.cast("double"), weight.cast("double") * words_per_weight)
    full_copies = F.coalesce(
        F.floor(F.try_divide(target, "source_size")), F.lit(0)
    ).cast("int")
    remainder = target - full_copies * F.col("source_size")
    target_columns = {"target": target, "whole": full_copies, "rest": remainder}
    return sources.rows.withColumns(target_columns).drop("weight", "limit", "corpus")


def _with_inclusion_scale(sources: Measured, doc_sizes: DataFrame) -> DataFrame:
    """Add the `scale` that converts sampling weights (`liking`) to inclusion probabilities.

    The scale makes each source's expected sample size equal to `rest`. Assuming that all documents
    above some weight have probability 1 gives a candidate scale for the others. As in
    `_with_targets`, the correct value is the maximum candidate.
    """
    weight_groups = doc_sizes.groupBy("source", "liking").agg(
        F.sum("size").alias("words")
    )
    # Sum as exact integers so that the ranks do not depend on row order.
    weight_groups = weight_groups.withColumn(
        "mass", (F.col("liking") * F.col("words")).cast("decimal(38, 0)")
    )
    cumulative = with_running_sums(
        weight_groups, ["source"], ["liking"], ["words", "mass"]
    )
    remaining_words = F.col("rest") - (F.col("words_total") - F.col("words_so_far"))
    scale = F.max(F.try_divide(remaining_words, F.col("mass_so_far").cast("double")))
    by_source = sources.onto(cumulative, ["source"], spread_by=["liking"]).groupBy(
        sources.rows.columns
    )
    return by_source.agg(F.coalesce(scale, F.lit(0.0)).alias("scale"))


def _with_pareto_rank(df: DataFrame) -> DataFrame:
    """Add `inclusion` and the Pareto `rank`: 0 if a document is always included, null if never."""
    scaled_weight = F.col("scale") * F.col("liking")
    inclusion = F.col("inclusion")
    draw = F.col("draw")
    rank = draw / (1 - draw) * F.try_divide(1 - inclusion, inclusion)
    return df.withColumn("inclusion", F.least(scaled_weight, F.lit(1.0))).withColumn(
        "rank", rank
    )
