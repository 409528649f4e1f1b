"""Helpers for applying this package's Arrow batch functions to DataFrames."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reachmart.functions.names import unique_column_name
from reachmart.llm.arrays import slices_by_weight

# Text bytes per call to a batch function, to bound memory use. A longer text is passed unsplit in its own chunk.
CHUNK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64

# A task holds several off-heap copies of an Arrow batch, so Spark's default of 64 MB is too large
# for small executors. This limit is applied unless the session already configures one.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def sanitize_utf8(text: str | Column) -> Column:
    """Make text safe for Python: nulls become empty strings and invalid UTF-8 bytes become replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: str | Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a struct column of type ``schema``, where ``func`` maps a chunk of texts to one array per field.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(spark_type))

    def process_chunk(texts: pa.Array) -> pa.StructArray:
        columns = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(func(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts, chunk_bytes):
                yield process_chunk(texts[chunk])
        pa.default_memory_pool().release_unused()

    _set_default_batch_limit(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from duplicating it in filters.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        sanitize_utf8(text)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, releasing unused Arrow memory before each worker goes idle."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``key``, so the result is independent of partitioning."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / 2**53
    # Prefilter so that each task doesn't send its own top ``size`` rows to the global limit.
    return (
        df.where(unit_hash < 1.25 * size / max(df.count(), 1))
        .orderBy(unit_hash)
        .limit(size)
    )


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
