import pytest

from riskframe.operators import lookups
from riskframe.session import with_setting


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force the large-corpus code paths: no broadcast lookups and many Arrow batches per task."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    with with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        yield
