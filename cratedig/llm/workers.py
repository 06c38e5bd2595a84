"""What the operators share when they run over Arrow batches in Spark's Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ROWS = 256  # rows handled and returned at a time, which bounds memory when texts are long

_MADE: dict[tuple[str, int], object] = {}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content. It is read where the job is started and sent to the workers, which need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def shared(spark: SparkSession, data: bytes, make: Callable[[bytes], object]) -> Callable[[], object]:
    """A function that gives ``make(data)`` in any worker process, made once there. ``data`` must be small."""
    sent = spark.sparkContext.broadcast(data)
    key = (f"{make.__module__}.{make.__qualname__}", hash(data))

    def get() -> object:
        if key not in _MADE:
            _MADE[key] = make(sent.value)
        return _MADE[key]

    return get


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, or it with underscores added, such that ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` successive places from ``starts[i]`` on, for each i in turn."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
