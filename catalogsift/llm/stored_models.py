"""Save and load fitted models, so later corpora are processed exactly like the training corpus.

A model is a bounded-size dataclass of arrays, numbers and labels, such as `Whitening` or
`LanguageModel`. It is written through Spark, so any file system works, and holds no pickled code.
"""

from dataclasses import fields
from io import BytesIO
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from catalogsift.sources.builds import Builds
from catalogsift.sources.snapshot import escape_glob_path

_CHUNK_BYTES = 1 << 20
_Model = TypeVar("_Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model as the latest version under ``path``. A failed save keeps the previous one."""
    archive = BytesIO()
    np.savez(archive, **vars(model))
    data = archive.getvalue()
    offsets = range(0, len(data), _CHUNK_BYTES)
    chunks = {"start": offsets, "chunk": [data[i : i + _CHUNK_BYTES] for i in offsets]}
    with Builds(spark, path).new() as build_dir:
        spark.createDataFrame(pa.table(chunks)).write.parquet(
            build_dir, compression="zstd"
        )


def load_model(spark: SparkSession, model_class: type[_Model], path: str) -> _Model:
    """Load the latest model under ``path``. Raise ``ValueError`` if it is not a ``model_class``."""
    chunks = spark.read.parquet(escape_glob_path(Builds(spark, path).latest()))
    arrays = np.load(
        BytesIO(b"".join(chunks.toArrow().sort_by("start")["chunk"].to_pylist()))
    )
    field_types = {field.name: field.type for field in fields(model_class)}
    if set(arrays) != set(field_types):
        raise ValueError(f"{path} holds no {model_class.__name__}")
    values = (
        arrays[name] if field_type is np.ndarray else field_type(arrays[name].tolist())
        for name, field_type in field_types.items()
    )
    return model_class(*values)
