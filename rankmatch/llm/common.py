"""Helpers the corpus operators share: batches of bounded size and tables written for reuse."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ..session import remove_own, shared_dir, ship_package

# Bytes of text handled at once inside a task. Arrays derived from a slice are
# many times larger than its text, so this bounds a Python worker's memory; a
# single longer text forms a slice of its own.
SLICE_BYTES = 1 << 20
# What is no part of a word when it stands at either end.
MARKS = " .,;:!?\"'()[]{}<>|*#$%&-_=/\\…«»“”„’"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession) -> str:
    """Path of a folder that doesn't exist yet, under the cluster's shared folder."""
    return f"{shared_dir(spark)}/rankmatch-llm/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` written once as Parquet, by default to a new folder under the cluster's shared folder.

    Used where several branches read a costly result: the work runs once, and a
    lost executor re-reads the table.
    """
    spark = df.sparkSession
    path = path or new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a ``written`` for tables that only the ``with`` block needs: they are removed at its end.

    What leaves the block must not read them, so write it outside of them first.
    """
    folder = new_folder(spark)

    def kept(df: DataFrame) -> DataFrame:
        table = written(df, f"{folder}/{uuid.uuid4().hex}")
        # Shuffle files stay on disk until the plan that made them is collected, which may be long after
        # the table is there: a JVM with memory to spare doesn't look for garbage.
        spark._jvm.System.gc()
        return table

    try:
        yield kept
    finally:
        remove_own(spark, folder)


# What a worker process remembers from task to task, as functions with ``cache_clear``.
CACHES: list = []


def clear_caches() -> None:
    for cache in CACHES:
        cache.cache_clear()


def release_memory() -> None:
    """Gives back to the system what Arrow and, where it can be told to, the C library hold without using it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def map_arrow(df: DataFrame, function, schema: str, caches: bool = False) -> DataFrame:
    """``df.mapInArrow`` with this package available to the Python workers.

    Workers stay for later tasks, so each task gives back the memory that it doesn't use any more, and
    first, unless it uses ``caches``, what earlier tasks remember.
    """
    def run(batches):
        if not caches:
            clear_caches()
        yield from function(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes of text in each piece."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of each text, split at ASCII white space: the distinct words, each word's index
    among them in text order, and the number of words per text (null: none)."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not real.all():  # white space at either end leaves empty strings
        rows = np.repeat(np.arange(len(texts)), counts)
        counts = np.bincount(rows[real], minlength=len(texts)).astype(np.int64)
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), counts


def plain(words_: pa.Array) -> pa.Array:
    """Words in lower case without marks around them."""
    return pc.utf8_trim(pc.utf8_lower(words_), MARKS)


def batch(schema: list[tuple[str, pa.DataType]], **columns) -> pa.RecordBatch:
    """A record batch of the given column types from arrays, NumPy arrays or lists."""
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v := columns[name], pa.Array) and v.type == kind else pa.array(v, kind)
         if not isinstance(v, pa.Array) else v.cast(kind) for name, kind in schema],
        names=[name for name, _ in schema])
