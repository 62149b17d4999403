"""Format conversations as training windows that fit a token budget.

Prefix sums of token counts assign each turn to a fixed-width bucket (`cell`), avoiding a sequential
scan of the conversation. Normal-sized conversations are shuffled once. Oversized ones are summed in
evenly sized slices and aggregated per bucket, with the same result. Only built-in SQL is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import chat_template as template
from riskframe.llm.columns import text_or_empty
from riskframe.llm.stored import materialize
from riskframe.operators.lookups import join_lookup, measure
from riskframe.operators.ordered import cumulative_frame, with_running_sums

MAX_TOKENS = 2048
HISTORY_TOKENS = 256

# Approximates a tokenizer: runs of letters, runs of digits, or any other non-whitespace character.
TOKEN = r"\p{L}+|\p{N}+|\S"
MARKER_TOKENS = 2

# Conversations above this estimated size are split across tasks.
_MAX_WHOLE_BYTES, _BYTES_PER_TURN = 1 << 20, 100


def format_windows(
    turns: DataFrame,
    max_tokens: int = MAX_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    text_tokens: Column | None = None,
    train_end_marker: bool = False,
) -> DataFrame:
    """Return one row per training window from turns with `conv_id`, `turn`, `role` and `text`.

    A window's `text` contains the conversation's opening system turn, up to `history_tokens` of
    complete earlier turns, and then its new turns, starting at the zero-based index `first_turn`.
    Every turn is new in exactly one window; the first `n_repeated` of the `n_turns` are repeated
    context. `loss_spans` holds the `start` and `end` code point offsets of the new assistant texts
    only, so no target is trained on twice. Spans include the end marker if `train_end_marker`.

    `text_tokens` is a column of per-turn token counts; by default, `TOKEN` matches are counted.
    `n_tokens` stays within `max_tokens` unless a single turn plus the system turn exceeds it.
    Turns are never truncated, so such a window is flagged `over_budget` instead.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation.
    Null turn numbers sort last; ties are broken by role, length and text hash. Duplicate rows are
    kept. Other columns are ignored. Empty input returns an empty result.
    """
    if max_tokens < 1 or history_tokens < 0:
        raise ValueError("the budget must be positive, and the history not negative")
    size = F.sum(F.octet_length(text_or_empty()) + _BYTES_PER_TURN).alias("size")
    oversized = (
        turns.groupBy(_conversation_key())
        .agg(size)
        .filter(F.col("size") > _MAX_WHOLE_BYTES)
    )
    oversized = measure(materialize(oversized.drop("size"), "huge-conversations"))
    rows = _render_turns(turns, text_tokens, train_end_marker)
    windows = _build_windows(
        _add_turn_offsets(oversized.filter(rows, "anti")), max_tokens, history_tokens
    )
    if oversized.count:
        sliced = _add_turn_offsets_sliced(oversized.filter(rows))
        windows = windows.union(_build_windows(sliced, max_tokens, history_tokens))
    return windows.withColumn("over_budget", F.col("n_tokens") > max_tokens)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its new `turns` and loss `targets`, both unescaped."""
    text = F.col("text")
    n_repeated = F.col("n_repeated")

    def extract_target(span: Column) -> Column:
        return template.unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(
        template.parse_turns(text), lambda _, index: index >= n_repeated
    )
    return windows.withColumns(
        {"turns": new_turns, "targets": F.transform("loss_spans", extract_target)}
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of `parse_windows` output for auditing.

    `turns_sha256` hashes every turn's role and text, each followed by a newline; `loss_sha256`
    hashes the concatenated targets. Digests cannot be partially aggregated, so unlike formatting,
    this requires each conversation to fit in a single task.
    """
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    segment = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join("targets", "").alias("targets"),
    )
    segments = parse_windows(windows).select(
        "conv_id",
        segment.alias("piece"),
        F.size("turns").alias("n"),
        F.length("text").alias("chars"),
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        F.sum("n").alias("n_turns"),
        F.sum(F.length("piece.targets")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.turns", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("pieces.targets", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _conversation_key() -> Column:
    """Wrap `conv_id` in a struct to make a null-safe join key."""
    return F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation")


def _render_turns(
    turns: DataFrame, text_tokens: Column | None, train_end_marker: bool
) -> DataFrame:
    """Apply the chat template to each turn and add its token count, target offsets and sort key."""
    role = F.coalesce("role", F.lit(""))
    text = text_or_empty()
    token_count = (
        F.regexp_count(text, F.lit(TOKEN)) if text_tokens is None else text_tokens
    )
    opening = template.opening_marker(role)
    closing = template.closing_marker(role)
    sort_key = F.struct(
        F.isnull("turn"), "turn", role, F.octet_length(text), F.xxhash64(text)
    )
    return turns.select(
        F.col("conv_id").cast("long"),
        _conversation_key(),
        sort_key.alias("order"),
        role.alias("role"),
        F.concat(opening, template.escape(text), closing).alias("rendered"),
        F.when(role == template.ASSISTANT, F.length(opening)).alias("before_target"),
        (F.lit(0) if train_end_marker else F.length(closing)).alias("after_target"),
        (F.greatest(token_count.cast("long"), F.lit(0)) + MARKER_TOKENS).alias(
            "tokens"
        ),
        F.lit(1).alias("turns"),
    )


def _turn_struct() -> Column:
    """Build a struct of the rendered turn, with `number` and token range from the running sums."""
    return F.struct(
        (F.col("turns_so_far") - 1).alias("number"),
        (F.col("tokens_so_far") - F.col("tokens")).alias("start"),
        F.col("tokens_so_far").alias("end"),
        *("rendered", "before_target", "after_target"),
        F.lit(0).cast("long").alias("window"),
    )


def _is_system_turn() -> Column:
    return (F.col("turns_so_far") == 1) & (F.col("role") == template.SYSTEM)


def _add_turn_offsets(rows: DataFrame) -> DataFrame:
    """Add the running sums and the `system` turn, processing each conversation in one task."""
    running_frame = cumulative_frame(Window.partitionBy("conv_id").orderBy("order"))
    full_frame = running_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        f"{column}_so_far": F.sum(column).over(running_frame)
        for column in ("tokens", "turns")
    }
    summed = rows.withColumns(sums | {"tokens_total": F.sum("tokens").over(full_frame)})
    return summed.withColumn(
        "system", F.first(F.when(_is_system_turn(), _turn_struct())).over(running_frame)
    )


def _add_turn_offsets_sliced(rows: DataFrame) -> DataFrame:
    """Like `_add_turn_offsets`, but distribute each conversation across tasks."""
    # Break ties by input partition id, so duplicate rows can fall into different slices.
    rows = rows.withColumn("task", F.spark_partition_id())
    summed = with_running_sums(
        rows, ["conv_id"], ["order", "task"], ["tokens", "turns"]
    )
    summed = materialize(summed, "turns")
    system_turns = summed.filter(_is_system_turn()).select(
        "conversation", _turn_struct().alias("system")
    )
    return join_lookup(
        summed, system_turns, ["conversation"], spread_by=["turns_so_far"]
    )


def _build_windows(
    turns_with_offsets: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Group each bucket's turns with their preceding context and build one or two windows.

    The bucket width reserves two equal margins of the token budget: one for history and one for the
    last turn to overflow the bucket. A turn that overflows the margin gets a separate window.
    """
    system_tokens = F.coalesce("system.end", F.lit(0))
    budget = F.greatest(max_tokens - system_tokens, F.lit(1))
    margin = F.least(F.lit(history_tokens), F.floor(budget / 4))
    width = F.when(F.col("tokens_total") <= max_tokens, budget).otherwise(
        budget - 2 * margin
    )
    end = F.col("tokens_so_far") - system_tokens
    start = F.greatest(end - F.col("tokens"), F.lit(0))
    bucket = F.floor(start / width)
    overflows = end > (bucket + 1) * width + margin
    candidates = turns_with_offsets.select(
        "conv_id",
        "system",
        budget.alias("room"),
        margin.alias("allowance"),
        _turn_struct()
        .withField("window", 2 * bucket + overflows.cast("int"))
        .alias("turn"),
        _is_system_turn().alias("is_system"),
        F.explode(F.sequence(bucket, F.floor((start + margin) / width))).alias("cell"),
    )
    buckets = candidates.groupBy("conv_id", "cell", "room", "allowance").agg(
        F.first("system").alias("system"),
        F.sort_array(F.collect_list(F.when(~F.col("is_system"), F.col("turn")))).alias(
            "near"
        ),
        F.collect_set("turn.window").alias("windows"),
    )
    bucket_windows = F.filter("windows", lambda window: window >= 2 * F.col("cell"))
    return _assemble_windows(buckets.withColumn("window", F.explode(bucket_windows)))


def _assemble_windows(windows: DataFrame) -> DataFrame:
    """Select each window's turns from `near`, concatenate them and compute the loss spans."""

    def is_new(turn: Column) -> Column:
        return turn["window"] == F.col("window")

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"]
        end = acc["chars"] + F.length(turn["rendered"])
        span = F.struct(
            (start + turn["before_target"]).alias("start"),
            (end - turn["after_target"]).alias("end"),
        )
        is_target = is_new(turn) & turn["before_target"].isNotNull()
        spans = F.when(is_target, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("chars"), spans.alias("spans"))

    new_turns = F.filter("near", is_new)
    new_start = F.array_min(new_turns["start"])
    new_end = F.array_max(new_turns["end"])
    min_start = F.greatest(new_start - F.col("allowance"), new_end - F.col("room"))
    body = F.filter(
        "near",
        lambda turn: is_new(turn)
        | ((turn["start"] >= min_start) & (turn["start"] < new_start)),
    )
    selected = windows.withColumn(
        "turns", F.array_compact(F.array_prepend(body, F.col("system")))
    )
    initial_acc = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    n_tokens = F.aggregate(
        "turns", F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return selected.select(
        "conv_id",
        F.array_min(F.filter("turns", is_new)["number"]).alias("first_turn"),
        F.array_join("turns.rendered", "").alias("text"),
        F.aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
        F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda turn: ~is_new(turn))).alias("n_repeated"),
        n_tokens.alias("n_tokens"),
    )
