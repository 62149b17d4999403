"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
but the last preserve the input columns, whatever their names, and return an empty result for empty
input. Intermediate results are written as Parquet tables to the shared checkpoint directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import OutputTakenError
from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.jaccard import drop_near_duplicates
from riskframe.llm.jobs import SOURCE_WEIGHTS
from riskframe.llm.mixing import cyclic_weights, mix_sources
from riskframe.llm.quality_rules import drop_rejected
from riskframe.llm.sharding import shard_manifest, write_shards
from riskframe.session import build_session
from riskframe.sources import files
from riskframe.sources.scratch import new_scratch_path, stage
from riskframe.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default quality rules, which also drop null and empty texts. Keeps duplicates."""
    return drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Blank texts are not deduplicated."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to size-bounded shards and add each row's location."""
    return write_shards(docs, path or new_scratch_path(spark, "shards"))


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the sharded rows.

    Shards are written to `output`, which must not exist, or to the checkpoint directory by default.
    """
    if output and files.exists(spark, output):
        raise OutputTakenError(f"{output} exists already; name another output")
    docs = read_table(spark, sf_dir, "documents")
    *transforms, (_, write) = STAGES
    for name, transform in transforms:
        docs = stage(transform(spark, docs, sf_dir), name)
    return write(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new path for the shards")
    options = parser.parse_args()
    shard_manifest(run(build_session(), options.tables, options.output)).show()


if __name__ == "__main__":
    main()
