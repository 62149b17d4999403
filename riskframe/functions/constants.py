"""Embed Python values as literals in a query plan."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Return a list or dict as a single literal; `lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
