"""Save and load fitted text models as single files, for reuse across corpora.

Each file is a NumPy archive with a JSON header. It contains only data; loading never executes code.
"""

import io
import json
import zipfile
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from riskframe.errors import MissingInputError, OutputTakenError, UnusableDataError
from riskframe.sources import files

_HEADER_KEY = "header"


def write_model(spark: SparkSession, path: str, kind: str, **fields: Any) -> None:
    """Write arrays and JSON-serializable values to `path`, which must not already exist."""
    if files.exists(spark, path):
        raise OutputTakenError(f"{path} exists already; name another output")
    arrays = {
        name: value for name, value in fields.items() if isinstance(value, np.ndarray)
    }
    header = {name: value for name, value in fields.items() if name not in arrays}
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **arrays, **{_HEADER_KEY: json.dumps({"kind": kind, **header})}
    )
    files.write_bytes(spark, path, buffer.getvalue())


def read_model(spark: SparkSession, path: str, *kinds: str) -> dict[str, Any]:
    """Load a model's `kind` and fields, validating that it is complete and one of `kinds`."""
    if not files.is_file(spark, path):
        raise MissingInputError(f"no model is saved at {path}")
    buffer = io.BytesIO(files.read_bytes(spark, path))
    try:
        with np.lib.npyio.NpzFile(buffer, allow_pickle=False) as archive:
            fields = dict(archive)
        fields |= json.loads(fields.pop(_HEADER_KEY).item())
    except (zipfile.BadZipFile, KeyError, ValueError) as error:
        raise UnusableDataError(f"{path} is not a whole model file") from error
    if fields.get("kind") not in kinds:
        raise UnusableDataError(f"{path} is not a model of {' or '.join(kinds)}")
    return fields
