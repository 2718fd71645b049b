"""What the corpus operators share: tables by name, bounded Arrow batches, UTF-8 bytes as arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words, as a class for Java and Python patterns.
SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """A missing text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for all columns but ``used``, and the selection that brings the names back.

    What an operator adds then can't clash with a column of the caller.
    """
    names = [name if name in used else f"other{i}" for i, name in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(held).alias(name) for held, name in zip(names, docs.columns)]


def partition_id() -> int:
    return TaskContext.get().partitionId()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, end to end, and the n + 1 bounds of its values."""
    wide = column.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    if len(wide) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of values that come to about ``most`` bytes each; a longer value stands alone."""
    start, n = 0, len(bounds) - 1
    while start < n:
        end = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
        end = max(start + 1, min(end, n))
        yield start, end
        start = end


def bounded(batches: Iterable[pa.RecordBatch], text: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each come to about ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        for start, end in slices(utf8(batch.column(text))[1], most):
            yield batch.slice(start, end - start)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A list column from the values of all rows end to end."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
