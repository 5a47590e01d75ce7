"""Helpers for running NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from aerolag.runtime import scratch_path
from aerolag.sources.filesystem import hadoop_path

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 18

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this library to the executors."""
    ship_library(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # Spark reuses the worker for other jobs, and NumPy cannot allocate memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices whose ``text`` column totals about ``slice_bytes``."""
    return map_batches(
        df, lambda batches: map(func, iter_text_slices(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key``. The caller must bound the group size."""

    def apply(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


def apply_text_udf(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``texts``. Nulls are passed as empty strings."""
    ship_library(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        values = values.fill_null("")
        return pa.concat_arrays(
            [
                func(values[start:end])
                for start, end in _slice_bounds(values, slice_bytes)
            ]
        )

    return arrow_udf(apply, result_type)(texts.cast("string"))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield batch slices containing about ``slice_bytes`` of text.

    Texts are never split, so a slice can exceed the limit by up to the size of its last text.
    """
    for batch in batches:
        for start, end in _slice_bounds(batch["text"], slice_bytes):
            yield batch[start:end]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return pairwise(run_bounds((sizes.cumsum() - sizes) // slice_bytes).tolist())


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(run_bounds(combined[key].to_numpy())[-2])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


@functools.lru_cache(maxsize=4)
def ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it through shared storage, so executors do not need it installed."""
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    file_system, zip_path = hadoop_path(spark, f"{scratch_path(spark, package)}.zip")
    stream = file_system.create(zip_path)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
