"""Run NumPy code inside Spark tasks on batches of bounded size."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shoptide
from shoptide import files
from shoptide.workspace import new_folder

Group = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]
KeyCounts = tuple[np.ndarray, np.ndarray]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_TEXT_BYTES_PER_SLICE = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 19
_ROWS_PER_BATCH = 2048

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    context = spark.sparkContext
    package_dir = Path(shoptide.__file__).parent
    if context.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_folder(spark, 'code')}/shoptide-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.to_uri(spark, path))
    _shipped_to.add(context.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with a function that depends on this package.

    Each batch is held in several copies, off-heap and in the Python worker, so this sets a small
    batch byte limit on the session unless one is already configured. Workers are reused across
    tasks, so Arrow is switched to NumPy's allocator and freed memory is returned to the OS.
    """

    def process_partition(batches: Batches) -> Batches:
        _release_freed_memory()
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        _release_freed_memory()

    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Iterable[tuple]],
    result_ddl: str,
    column: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Replace `column` with the columns in `result_ddl`; `func` returns one tuple per text.

    `func` receives about 1 MB of complete texts per call, with nulls passed as empty strings.
    Other columns pass through unless their name collides with a result column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*(name for name in result_schema.names if name != column))
    df = df.withColumn(column, col(column).cast("string"))
    text_index = df.columns.index(column)
    passthrough_indices = [
        i for i in range(len(df.columns)) if keep_text or i != text_index
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *result_schema])
    types = to_arrow_schema(result_schema).types

    def append_columns(batches: Batches) -> Batches:
        for batch, texts in _iter_text_slices(batches, text_index):
            columns = [
                *batch.select(passthrough_indices).columns,
                *_to_arrow_arrays(func(texts), types),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return map_batches(df, append_columns, schema)


def count_keys(examples: DataFrame, key_func: Callable[[str], np.ndarray]) -> DataFrame:
    """Return the `count` per `label` of each integer `key` that `key_func` extracts from `text`.

    Tasks pre-aggregate each megabyte of text and merge many partial counts before emitting them.
    Spark aggregates again before the shuffle, so hot labels and keys do not cause skew.
    """
    examples = examples.select("label", col("text").cast("string"))
    schema = StructType(
        [examples.schema["label"], *StructType.fromDDL("key bigint, count bigint")]
    )
    arrow_schema = to_arrow_schema(schema)

    def flush(buffer: dict[object, list[KeyCounts]]) -> Batches:
        while buffer:
            label, partial_counts = buffer.popitem()
            keys, counts = _merge_counts(partial_counts)
            labels = pa.repeat(pa.scalar(label, arrow_schema.types[0]), len(keys))
            yield pa.RecordBatch.from_arrays([labels, keys, counts], arrow_schema.names)

    def count_partition(batches: Batches) -> Batches:
        buffer, num_buffered = defaultdict(list), 0
        for batch, texts in _iter_text_slices(batches, 1):
            texts_by_label = defaultdict(list)
            for label, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                texts_by_label[label].append(text)
            for label, group in texts_by_label.items():
                keys, counts = np.unique(
                    np.concatenate([*map(key_func, group)]), return_counts=True
                )
                buffer[label].append((keys, counts))
                num_buffered += len(keys)
            if num_buffered >= _MAX_BUFFERED_COUNTS:
                yield from flush(buffer)
                num_buffered = 0
        yield from flush(buffer)

    preaggregated = map_batches(examples, count_partition, schema)
    return preaggregated.groupBy("label", "key").agg(F.sum("count").alias("count"))


def map_groups(
    df: DataFrame, key: str, func: Callable[[Group], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each group, passed as NumPy arrays by column name, and return its rows.

    The caller must bound the group size. Unlike `applyInArrow`, this sends many groups in one
    Arrow batch, which matters when most of them have two or three rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = (row for group in _groups(batches, key) for row in func(group))
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays(
                _to_arrow_arrays(rows, arrow_schema.types), arrow_schema.names
            )

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _merge_counts(partial_counts: Sequence[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys.astype(np.int64), np.bincount(inverse, counts).astype(np.int64)


def _to_arrow_arrays(
    rows: Iterable[tuple], types: Sequence[pa.DataType]
) -> list[pa.Array]:
    columns = zip(*rows, strict=True)
    return [
        pa.array(values, dtype) for values, dtype in zip(columns, types, strict=True)
    ]


def _iter_text_slices(
    batches: Batches, text_index: int
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_index)).fill_null(0).to_numpy()
        slice_ids = np.cumsum(sizes, dtype=np.int64) // _TEXT_BYTES_PER_SLICE
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            batch_slice = batch.slice(start, end - start)
            encoded = batch_slice.column(text_index).cast(pa.large_binary()).to_pylist()
            yield batch_slice, [
                text.decode(errors="replace") if text else "" for text in encoded
            ]


def _groups(batches: Batches, key: str) -> Iterator[Group]:
    """Yield groups of consecutive rows with the same key, which may span batch boundaries."""
    pending_group: Group = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        for name, pending_values in pending_group.items():
            columns[name] = np.concatenate([pending_values, columns[name]])
        starts = [0, *np.flatnonzero(columns[key][1:] != columns[key][:-1]) + 1]
        for start, end in pairwise(starts):
            yield {name: values[start:end] for name, values in columns.items()}
        pending_group = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending_group:
        yield pending_group
