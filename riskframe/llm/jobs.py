"""Jobs that run each corpus operator with default settings on a directory of tables.

The tables are `documents` (doc_id, text, lang, source), `benchmark` (item_id, text), `labels`
(doc_id, quality, toxic) and `conversations` (conv_id, turn, role, text). Classifier jobs hold out
one fold of the documents for evaluation, and save their model if given an output path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import quality_rules
from riskframe.llm.chat import format_windows
from riskframe.llm.decontamination import find_contamination
from riskframe.llm.jaccard import near_duplicate_groups
from riskframe.llm.language import LanguageModel
from riskframe.llm.learning import in_fold
from riskframe.llm.mixing import cyclic_weights, plan_mix
from riskframe.llm.model_files import read_model
from riskframe.llm.passages import remove_repeated_passages
from riskframe.llm.quality_ranker import QualityModel, quality_features
from riskframe.llm.sharding import write_shards
from riskframe.llm.toxicity import COMMON_INSULTS, ToxicityModel
from riskframe.sources.scratch import new_scratch_path
from riskframe.sources.tables import read_table

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "inclusion",
        "source",
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matched item ids."""
    flagged = find_contamination(
        _read_texts(spark, tables), read_table(spark, tables, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Format conversations as training windows within a token budget, with loss masks."""
    return format_windows(read_table(spark, tables, "conversations"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report the duplicate spans."""
    deduplicated = remove_repeated_passages(_read_texts(spark, tables))
    return deduplicated.withColumn("has_repeats", F.col("repeated_words") > 0)


def rule_verdicts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each document's metrics, failure bits and whether it passes the standard policy."""
    results = quality_rules.apply_policy(
        quality_rules.write_ledger(_read_texts(spark, tables), output)
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality_rules.BASE_POLICY.keeps()).alias("base_failed")
    return results.select(
        *columns, base_failed, "kept", "failure_bits", "policy_version"
    )


def rule_contributions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report the documents rejected by each rule of each policy, in total and by that rule alone."""
    policies = (
        quality_rules.BASE_POLICY,
        quality_rules.STANDARD_POLICY,
        quality_rules.STRICT_POLICY,
    )
    ledger = quality_rules.write_ledger(_read_texts(spark, tables), output)
    return quality_rules.rule_ablations(ledger, policies)


def corpus_shards(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the documents to shards and return their locations, as read back from the files."""
    docs = read_table(spark, tables, "documents")
    shards = write_shards(docs, output or new_scratch_path(spark, "shards"))
    return shards.select("doc_id", "shard_id", "local_depth", "n_bytes")


def toxicity_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    docs = _read_texts(spark, tables)
    held_out = in_fold(4, 2)
    model = ToxicityModel.fit(
        docs, _read_labels(spark, tables, "toxic", held_out), COMMON_INSULTS
    )
    if output:
        model.save(spark, output)
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    features = quality_features(_read_texts(spark, tables))
    held_out = in_fold(5, 0)
    model = QualityModel.fit(features, _read_labels(spark, tables, "quality", held_out))
    if output:
        model.save(spark, output)
    scored = model.classify(features)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "merit"
    )


def language_predictions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict every document's language."""
    held_out = in_fold(5, 0)
    model = LanguageModel.fit(read_table(spark, tables, "documents").filter(~held_out))
    if output:
        model.save(spark, output)
    predictions = model.predict(_read_texts(spark, tables))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def saved_model_scores(spark: SparkSession, tables: str, model: str) -> DataFrame:
    """Score each document with a saved classifier; requires no labels or `lang` column."""
    docs = _read_texts(spark, tables)
    match read_model(spark, model, "language", "quality", "toxicity")["kind"]:
        case "language":
            return LanguageModel.load(spark, model).predict(docs).drop("text")
        case "quality":
            return QualityModel.load(spark, model).classify(quality_features(docs))
        case _:
            return ToxicityModel.load(spark, model).score(docs).drop("text")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, tables))


def _read_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents").select("doc_id", "text")


def _read_labels(
    spark: SparkSession, tables: str, kind: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, tables, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(kind).alias("label"))
