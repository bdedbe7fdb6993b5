"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adledger.llm.arrays import SLICE_BYTES, slice_batch
from adledger.sources.shipping import prepare_workers

# A task's output for one batch: maps each result column name to a list or array of values.
ColumnBatch = Mapping[str, Any]


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements."""
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return vector.isNotNull() & (F.size(vector) > 0) & all_finite


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide and round up to the nearest integer."""
    return F.ceil(dividend / divisor)


def hash_bucket(key: Column, num_buckets: Column | int) -> Column:
    """Hash a key into one of `num_buckets` buckets, deterministically across task retries."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def column_ddl(df: DataFrame, col_name: str) -> str:
    """Return a column's name and type as DDL, for passing it through to an output schema."""
    return f"{col_name} {df.schema[col_name].dataType.simpleString()}"


def _release_memory_after(results: Iterable) -> Iterator:
    """Yield a task's results, then release the worker's unused Arrow memory to the OS.

    Workers are reused across tasks, so idle ones would otherwise stay at their peak memory usage.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield from results
    pa.default_memory_pool().release_unused()


def _make_batch_builder(schema: str) -> Callable[[ColumnBatch], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return lambda columns: pa.record_batch(
        [to_array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    prepare_workers(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: _release_memory_after(map(build_batch, func(batches))), schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to a DataFrame with a `text` column, one batch slice at a time."""
    return map_partitions(
        df,
        lambda batches: (func(s) for b in batches for s in slice_batch(b, slice_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    prepare_workers(df.sparkSession)
    build_batch = _make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(group))])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_with_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns that `func` computes from `inputs`, replacing any with the same name.

    Only `inputs` are serialized to Python. If one is named `text`, batches are processed in slices.
    """
    prepare_workers(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    result_schema = StructType.fromDDL(schema)

    def process_batch(struct_array: pa.StructArray) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(struct_array)
        chunks = (
            slice_batch(batch, slice_bytes) if "text" in batch.column_names else [batch]
        )
        return pa.concat_arrays(
            [build_batch(func(chunk)).to_struct_array() for chunk in chunks]
        )

    @F.arrow_udf(result_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(map(process_batch, batches))

    input_struct = F.struct(*(value.alias(name) for name, value in inputs.items()))
    replaced_cols = {name.lower() for name in result_schema.names}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in replaced_cols
    ]
    # The generator blocks predicate pushdown, which could make Spark evaluate the UDF twice.
    return df.select(*passthrough_cols, F.inline(F.array(compute(input_struct))))
