"""Access to a directory of input tables: raw data landed by syncs and downstream table extracts."""

from collections.abc import Collection
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adledger import schemas
from adledger.sources.files import Location

INPUT_SCHEMAS = {
    "sync_requests": schemas.REQUESTS,
    "advertiser_listings": schemas.LISTINGS,
    "insight_responses": schemas.RESPONSES,
    "named_advertisers": schemas.NAMED_ADVERTISERS,
    "listing_pages": schemas.LISTING_PAGES,
    "insight_pages": schemas.INSIGHT_PAGES,
    "ad_history": schemas.FACTS,
    "ad_staging": schemas.TEXT_FACTS,
    "load_archive": schemas.ARCHIVE,
    "ad_catalog": schemas.CATALOG,
    "delivery_events": schemas.EVENTS,
}

# Landing tables that are partitioned by run, and their partition column.
_RUN_PARTITIONED_TABLES = (
    "advertiser_listings",
    "insight_responses",
    "named_advertisers",
)
_RUN_PARTITION_COLUMN = "run"

# Keep row groups small: a reader may hold a full one in memory, at many times its size on disk.
_BODY_FILE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame that has a known size and needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


class DataFolder:
    """Input tables stored as `<name>.parquet`, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self.spark = spark
        self.root = Location(spark, path)

    def location(self, name: str) -> Location:
        """Return the path of the named table."""
        return self.root / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self._read_files(name, [self.location(name)])

    def read_runs(self, name: str, run_ids: Collection[int]) -> DataFrame:
        """Read the rows of the given runs, pruning other runs' partitions before listing files."""
        table_path = self.location(name)
        run_partitions = {f"{_RUN_PARTITION_COLUMN}={run_id}" for run_id in run_ids}
        entries = [
            entry for entry in table_path.entries() if not entry.startswith(("_", "."))
        ]
        selected_entries = [
            entry
            for entry in entries
            if entry in run_partitions
            or not entry.startswith(f"{_RUN_PARTITION_COLUMN}=")
        ]
        paths = (
            [table_path]
            if selected_entries == entries
            else [table_path / entry for entry in selected_entries]
        )
        return self._read_files(name, paths).where(F.col("run_id").isin(list(run_ids)))

    def _read_files(self, name: str, paths: list[Location]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], INPUT_SCHEMAS[name])
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        return reader.parquet(*map(str, paths), recursiveFileLookup=True)

    def read_stream(
        self, name: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the named table as a streaming file source."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # Use a glob, which can also match a single file; a plain path must be a directory.
        return reader.parquet(
            str(self.location("{" + name + "}")), recursiveFileLookup=True
        )

    def land(self, name: str, df: DataFrame) -> None:
        """Append rows to the named table, creating it if it does not exist.

        Rows are written to a hidden directory and then renamed into the table, so readers never
        see a partial batch for a run, and concurrent jobs can append without locking.
        """
        table_path = self.location(name)
        columns = INPUT_SCHEMAS[name].fieldNames()
        temp_dir = table_path.fresh("_delivery")
        batch_name = temp_dir.name.removeprefix("_")
        options = _BODY_FILE_OPTIONS if "body" in columns else {}
        try:
            if name in _RUN_PARTITIONED_TABLES:
                writer = df.select(
                    *columns, F.col("run_id").alias(_RUN_PARTITION_COLUMN)
                ).write.partitionBy(_RUN_PARTITION_COLUMN)
                writer.options(**options).parquet(str(temp_dir))
                for partition in (
                    entry
                    for entry in temp_dir.entries()
                    if entry.startswith(_RUN_PARTITION_COLUMN)
                ):
                    (table_path / partition).make_folder()
                    (temp_dir / partition).rename(table_path / partition / batch_name)
            else:
                df.select(*columns).write.options(**options).parquet(str(temp_dir))
                temp_dir.rename(table_path / batch_name)
        finally:
            temp_dir.remove()

    def requests(self) -> DataFrame:
        """Read the sync requests, one row per run."""
        return self.read("sync_requests")

    def listings(self) -> DataFrame:
        """Read the raw advertiser listing responses."""
        return self.read("advertiser_listings")

    def responses(self) -> DataFrame:
        """Read the raw insights responses."""
        return self.read("insight_responses")

    def history(self) -> DataFrame:
        """Read the typed ad-day facts."""
        return self.read("ad_history")

    def staging(self) -> DataFrame:
        """Read the staged batch of facts, with metrics as raw strings."""
        return self.read("ad_staging")

    def archive(self) -> DataFrame:
        """Read the archive of earlier fact batches, each retained in full."""
        return self.read("load_archive")

    def catalog(self) -> DataFrame:
        """Read the ad catalog: each ad with its campaign, campaign group and advertiser."""
        return self.read("ad_catalog")

    def events(self) -> DataFrame:
        """Read the individual impression, click and video play events."""
        return self.read("delivery_events")
