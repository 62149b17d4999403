"""Materialize DataFrames in the shared checkpoint directory and broadcast models to executors."""

import pickle
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from riskframe.session import with_setting
from riskframe.sources.scratch import stage

_WRITE_CONFIG = {
    # Downstream steps recover from the table, so its shuffle files are no longer needed. They can
    # be as large as the corpus and would otherwise stay on disk until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: Python workers retain their peak batch memory, which later steps need.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, minimizing retained disk and memory."""
    with ExitStack() as stack:
        for name, value in _WRITE_CONFIG.items():
            stack.enter_context(with_setting(df.sparkSession, name, value))
        return stage(df, label)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledValue:
    data: bytes

    def __reduce__(self):
        return pickle.loads, (self.data,)
