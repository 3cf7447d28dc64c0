"""Runs Python functions on the executors, over Arrow batches of text with a bounded byte size."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchmart.llm.arrays import lengths_to_offsets
from pitchmart.sources import files
from pitchmart.sources.scratch import create_scratch_folder

Columns = Mapping[str, Any]

# Small enough for the working arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a batch of empty texts is also bounded.
ROW_BYTES = 128

_ship_lock = Lock()
_shipped_to: set[str] = set()


def text_bytes(column: str = "text") -> Column:
    """Cast a column to valid UTF-8 bytes. Nulls become empty and invalid sequences become the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).cast("binary")


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], Columns],
    return_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of the ``text`` column and return a struct column matching ``return_schema``."""
    spark_schema, arrow_schema = _prepare_udf(spark, return_schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(func(texts[chunk].to_pylist()), arrow_schema)
            for chunk in _batch_slices(texts, batch_bytes)
        ]
        _release_memory()
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(apply, spark_schema)(text_bytes())


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    return_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run :func:`map_batches` with ``text`` as bytes. A batch holds at most ``batch_bytes`` of text, or one row."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in _batch_slices(batch["text"], batch_bytes)
        )

    return map_batches(
        df.withColumn("text", text_bytes()), apply_in_chunks, return_schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    return_schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield mappings of column names to values."""
    spark_schema, arrow_schema = _prepare_udf(df.sparkSession, return_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], return_schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_udf(df.sparkSession, return_schema)

    def apply(group: pa.Table) -> pa.Table:
        result = pa.table(_to_record_batch(func(group), arrow_schema))
        _release_memory()
        return result

    return df.groupBy(key).applyInArrow(apply, spark_schema)


def _release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle workers alive, and each would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _prepare_udf(
    spark: SparkSession, return_schema: str
) -> tuple[StructType, pa.Schema]:
    with _ship_lock:
        if spark.sparkContext.applicationId not in _shipped_to:
            _ship_library(spark)
            _shipped_to.add(spark.sparkContext.applicationId)
    spark_schema = StructType.fromDDL(return_schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, so that it does not need to be installed on them."""
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return  # The package was loaded from an archive, which spark-submit has already shipped.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    path = files.qualify_path(
        spark, f"{create_scratch_folder(spark, 'code')}/{package.name}-code.zip"
    )
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
