"""Utilities for processing size-bounded Arrow batches with NumPy inside Spark tasks."""

import gc
import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache, lru_cache
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from jobtide.session import is_local
from jobtide.sources import files
from jobtide.workspace import get_checkpoint_dir

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 8 << 20
IDLE_SECONDS = 2
# With large rows, the Parquet writer must check its buffer size after every row to keep row groups small.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply a function from this package with `mapInArrow`."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks on long texts. Executors do not need the library installed.

    Spark holds several off-heap copies of each batch while sending it to a worker, so batches are
    capped at `BATCH_BYTES` unless the session already sets a limit.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    """Make the library importable in tasks, via PYTHONPATH in local mode or a zip in the checkpoint directory."""
    spark = SparkSession.active()
    package_dir = Path(__file__).resolve().parent.parent
    zip_buffer = io.BytesIO()
    if is_local(spark):
        paths = [str(package_dir.parent), context.environment.get("PYTHONPATH")]
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        return
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    fs, path = files.resolve(
        spark, f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(path.toString())


class WorkerCache[T]:
    """Cache an expensive object across a worker's consecutive tasks and evict it when the worker is idle."""

    def __init__(self, factory: Callable[[str], T]) -> None:
        self._make = lru_cache(maxsize=1)(factory)
        self._expiry: Timer | None = None

    @contextmanager
    def made_from(self, definition: str) -> Iterator[T]:
        """Get or create the object for `definition` and yield it for the duration of a task."""
        if self._expiry:
            self._expiry.cancel()
        try:
            yield self._make(definition)
        finally:
            self._expiry = Timer(IDLE_SECONDS, self._release)
            self._expiry.daemon = True
            self._expiry.start()

    def _release(self) -> None:
        self._make.cache_clear()
        gc.collect()


def chunk_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield item ranges `[start, end)` spanning at most `max_size`. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def split_text_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches to at most `max_bytes` of `text`. An oversized text gets its own batch, untruncated."""
    for batch in batches:
        for start, end in chunk_ranges_by_size(
            flatten_text_bytes(batch["text"])[1], max_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows already sorted by the integer `key` so no group spans batches. Groups must be small."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(find_run_starts(combined[key].to_numpy())[-1])
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.take(np.arange(last_group_start, len(combined)))
    if pending is not None:
        yield pending


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts` and the offsets that delimit them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing `data` at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by slicing `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert `lengths` to cumulative offsets starting at zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash, based on the SplitMix64 finalizer, to unsigned 64-bit integers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    return values
