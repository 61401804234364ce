"""Helpers for running NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import ctypes
import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.storage import get_shared_folder

Columns = Sequence
Kept = TypeVar("Kept")

TEXT_CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_worker_cache: dict[str, dict[Callable, object]] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = (
            get_shared_folder(spark).session_folder("ledgerwatch-code")
            / f"ledgerwatch-{uuid.uuid4().hex}.zip"
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.path)
        _shipped_app_ids.add(sc.applicationId)


def get_worker_cached(factory: Callable[..., Kept], *args: object) -> Kept:
    """Build an expensive object once per worker per ``map_batches`` step. It is evicted when another step runs."""
    (step_cache,) = _worker_cache.values()
    if factory not in step_cache:
        step_cache[factory] = factory(*args)
    return step_cache[factory]


def _release_memory(step_id: str) -> None:
    """Evict other steps' cached objects from this worker and return the allocators' free pages to the OS."""
    step_cache = _worker_cache.pop(step_id, {})
    _worker_cache.clear()
    _worker_cache[step_id] = step_cache
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns in ``schema`` order.

    Batches are held off-heap in both the JVM and Python, and workers are reused across tasks. Batches are therefore
    kept small unless the user has configured their size, and unused memory is released before and after each task.
    """
    ship_package(spark := df.sparkSession)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * TEXT_CHUNK_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    step_id = uuid.uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory(step_id)
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
            pa.default_memory_pool().release_unused()
        _release_memory(step_id)

    return df.mapInArrow(process_partition, schema)


def pieces(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``text``. Texts are never split."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded chunks of complete documents."""
    return map_batches(docs, lambda batches: map(func, pieces(batches)), schema)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8. Spark strings may contain malformed bytes, which are replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and offsets. The inverse of ``flatten_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(values: Sequence, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
