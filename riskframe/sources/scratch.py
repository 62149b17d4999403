"""Intermediate tables in the cluster's shared checkpoint directory.

Jobs that scan the same rows several times materialize them once as Parquet. Later passes read
only the columns they need, and a lost executor means rereading files, not recomputing the lineage.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingInputError
from riskframe.sources import files


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder. The folder is also made the
    context's checkpoint folder, which the iterative MLlib trainers use to cut their lineage.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/riskframe-{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table, deleted on application exit, and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    files.remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory, truncating lineage but keeping partitions and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
