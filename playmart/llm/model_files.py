"""Save and load fitted models so they can be reused on later batches of documents.

A model consists of a few named arrays of bounded size. They are stored as a small Parquet table, which works on
any file system that Spark supports and, unlike pickle, does not execute code on load.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from playmart.operators.frames import literal_rows

ARRAY_SCHEMA = (
    "model string, name string, dtype string, shape array<bigint>, data binary"
)


def write_arrays(
    spark: SparkSession, folder: str, model_type: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write named arrays, tagged with `model_type`, to a new folder. Raises if the folder already exists."""
    named_arrays = zip(arrays, map(np.asarray, arrays.values()), strict=True)
    rows = [
        (model_type, name, array.dtype.str, array.shape, array.tobytes())
        for name, array in named_arrays
    ]
    literal_rows(spark, rows, ARRAY_SCHEMA).write.parquet(folder)


def read_arrays(
    spark: SparkSession, folder: str, model_type: str
) -> dict[str, np.ndarray]:
    """Read arrays saved by `write_arrays`. Raises if the model is missing or does not match `model_type`."""
    rows = spark.read.schema(ARRAY_SCHEMA).parquet(folder).toArrow().to_pylist()
    if {row["model"] for row in rows} != {model_type}:
        raise ValueError(f"{folder} holds no {model_type}")
    return {
        row["name"]: np.frombuffer(row["data"], row["dtype"]).reshape(row["shape"])
        for row in rows
    }
