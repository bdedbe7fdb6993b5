"""File formats and partitioning for warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from adledger.functions.dates import month_start
from adledger.operators.keyed import KEY_BUCKET_COLUMN, repartition_without_coalescing
from adledger.sources.files import Location, isolated_attempt_options
from adledger.sources.inputs import create_local_df

# The hidden partition column, and its value in an unpartitioned table.
PARTITION_COLUMN = "stored_part"
SINGLE_PARTITION = "all"

WriteMode = Literal["append", "overwrite", "overwrite_parts"]

# Options that let text formats round-trip microseconds, surrounding whitespace and line breaks.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_LOSSLESS_OPTIONS = {
    "json": TIMESTAMP_OPTIONS,
    "csv": {
        **TIMESTAMP_OPTIONS,
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Override session settings that skip corrupt or missing files, or a rewrite would lose their rows.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def get_partition_dir(base_dir: Location, partition: str) -> Location:
    """Return the directory that Spark uses for a partition under `base_dir`."""
    return base_dir / f"{PARTITION_COLUMN}={partition}"


class WriteResult(NamedTuple):
    """The row count and partition values of a write."""

    rows: int
    parts: list[str]


@dataclass(frozen=True)
class Layout:
    """A table's file format, format options and partitioning scheme.

    Each partition holds one `value` or one `month` of the date or integer column `split_by`.
    Partitions are the unit of reads and rewrites; the partition column is hidden from readers.
    """

    split_by: str | None = None
    grain: Literal["value", "month"] = "value"
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.grain not in ("value", "month"):
            raise ValueError(f"grain must be 'value' or 'month', not {self.grain!r}")

    def file_options(self) -> dict[str, str]:
        """Return the format's lossless defaults, overridden by the caller's options."""
        return {**_LOSSLESS_OPTIONS.get(self.format, {}), **self.options}

    def part(self, value: Column | None = None) -> Column:
        """Return the partition value for each row, or for a given value of `split_by`."""
        if self.split_by is None:
            return F.lit(SINGLE_PARTITION)
        value = F.col(self.split_by) if value is None else value
        partition_value = month_start(value) if self.grain == "month" else value
        return F.coalesce(partition_value.cast("string"), F.lit("none"))

    def parts_between(self, start_date: date, end_date: date) -> set[str]:
        """Return the partition values that `part` assigns to an inclusive date range."""
        days = (
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
        return {
            str(day.replace(day=1) if self.grain == "month" else day) for day in days
        }

    def regroup(self, df: DataFrame) -> DataFrame:
        """Shuffle rows by partition value so tasks don't each write a small file per partition.

        AQE splits a large partition across tasks, but only by byte size. Rows with a non-null
        `KEY_BUCKET_COLUMN` are therefore also repartitioned by bucket, regardless of their size.
        """
        if KEY_BUCKET_COLUMN not in df.columns:
            return df.hint("rebalance", PARTITION_COLUMN)
        bucketed_df = repartition_without_coalescing(
            df.filter(F.isnotnull(KEY_BUCKET_COLUMN)),
            PARTITION_COLUMN,
            KEY_BUCKET_COLUMN,
        ).drop(KEY_BUCKET_COLUMN)
        return self.regroup(
            df.filter(F.isnull(KEY_BUCKET_COLUMN)).drop(KEY_BUCKET_COLUMN)
        ).union(bucketed_df)


UNPARTITIONED = Layout()
BY_MONTH = Layout("date", "month")
BY_DAY = Layout("date")


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, layout and creation time in epoch milliseconds."""

    schema: StructType
    layout: Layout
    created_ms: int

    def __post_init__(self):
        if not {PARTITION_COLUMN, KEY_BUCKET_COLUMN}.isdisjoint(
            self.schema.fieldNames()
        ):
            raise ValueError(
                f"the column names {PARTITION_COLUMN} and {KEY_BUCKET_COLUMN} are reserved"
            )
        split_by = self.layout.split_by
        if split_by and not isinstance(
            self.schema[split_by].dataType, DateType | IntegralType
        ):
            raise ValueError(
                f"cannot split by {split_by}: it is neither a date nor an integer"
            )

    def to_dict(self) -> dict[str, Any]:
        """Serialize this definition to a JSON-compatible dict."""
        return {
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
            "created_ms": self.created_ms,
        }

    @classmethod
    def from_dict(cls, metadata: Mapping[str, Any]) -> TableDefinition:
        """Deserialize a definition produced by `to_dict`."""
        schema = StructType.fromJson(metadata["schema"])
        return cls(schema, Layout(**metadata["layout"]), metadata["created_ms"])

    def read(
        self, base_dir: Location, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the rows under `base_dir`, including the partition column.

        If `partitions` is given, all other partitions are pruned before files are listed.
        """
        options = self.layout.file_options() | _STRICT_READ_OPTIONS
        reader = base_dir.spark.read.format(self.layout.format).options(**options)
        if self.layout.split_by is None:
            df = (
                reader.schema(self.schema)
                .load(str(base_dir))
                .withColumn(PARTITION_COLUMN, self.layout.part())
            )
            return (
                df
                if partitions is None or SINGLE_PARTITION in partitions
                else df.limit(0)
            )
        read_schema = StructType(
            [*self.schema, StructField(PARTITION_COLUMN, StringType())]
        )
        if partitions is None:
            return reader.schema(read_schema).load(str(base_dir))
        partition_dirs = (
            get_partition_dir(base_dir, partition) for partition in sorted(partitions)
        )
        paths = [str(path) for path in partition_dirs if path.exists()]
        if not paths:
            return create_local_df(base_dir.spark, [], read_schema)
        return reader.schema(read_schema).option("basePath", str(base_dir)).load(paths)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema, add the partition column, and shuffle by it if partitioned."""
        bucket_fields = [
            field for field in df.schema if field.name == KEY_BUCKET_COLUMN
        ]
        df = df.to(StructType([*self.schema, *bucket_fields])).withColumn(
            PARTITION_COLUMN, self.layout.part()
        )
        return (
            self.layout.regroup(df)
            if self.layout.split_by
            else df.drop(KEY_BUCKET_COLUMN)
        )

    def write(self, df: DataFrame, base_dir: Location, mode: WriteMode) -> WriteResult:
        """Write the output of `arrange` or `read` to `base_dir`, counting rows in the same pass."""
        split_by = self.layout.split_by
        metric_exprs = [F.count("*").alias("rows")]
        if not split_by:
            df = df.drop(PARTITION_COLUMN)
        else:
            df = df.sortWithinPartitions(PARTITION_COLUMN, split_by)
            metric_exprs.append(F.collect_set(PARTITION_COLUMN).alias("parts"))

        observation = Observation()
        (
            df.observe(observation, *metric_exprs)
            .write.format(self.layout.format)
            .options(
                **self.layout.file_options(),
                **(isolated_attempt_options() if mode == "append" else {}),
            )
            .option(
                "partitionOverwriteMode",
                "dynamic" if mode == "overwrite_parts" else "static",
            )
            .mode("append" if mode == "append" else "overwrite")
            .partitionBy([PARTITION_COLUMN] if split_by else [])
            .save(str(base_dir))
        )
        metrics = observation.get
        return WriteResult(
            metrics["rows"], sorted(metrics.get("parts", [SINGLE_PARTITION]))
        )
