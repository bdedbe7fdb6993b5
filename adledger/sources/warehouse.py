"""Table catalog that maps `project.dataset.table` to `<root>/<project>/<dataset>/<table>`."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import reduce
from os import PathLike
from typing import Any, Literal
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.schemas import DEFAULT_DATASET
from adledger.sources.files import Location
from adledger.sources.layout import BY_DAY, UNPARTITIONED, Layout
from adledger.sources.leases import exclusive
from adledger.sources.tables import Table

log = logging.getLogger(__name__)

DEFAULT_PROJECT = "default"
HISTORY_TABLE = "ads"
STAGING_TABLE = "ads_temp"

_STATISTICS_SCHEMA = "table_id STRING, created TIMESTAMP, modified TIMESTAMP, num_rows BIGINT, num_bytes BIGINT"

# Temporary views are session-scoped, so statements are resolved one at a time.
_TEMP_VIEW_LOCK = threading.Lock()


def _to_safe_dir_name(name: str) -> str:
    """Escape a request-supplied name so `..`, `/` and `*` cannot cause traversal or globbing."""
    return quote(name, safe="").replace(".", "%2E") or "%"


class Warehouse:
    """A root directory of projects. `layout` sets the partitioning of new fact tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike | Location,
        default_project: str = DEFAULT_PROJECT,
        layout: Layout = BY_DAY,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.default_project = default_project
        self.layout = layout

    def dataset(
        self, dataset_id: str = DEFAULT_DATASET, project_id: str | None = None
    ) -> Dataset:
        """Return a project's dataset. It is created implicitly with its first table."""
        project_id = self.default_project if project_id is None else project_id
        dataset_dir = (
            self.root / _to_safe_dir_name(project_id) / _to_safe_dir_name(dataset_id)
        )
        return Dataset(dataset_dir, f"{project_id}.{dataset_id}", self.layout)


@dataclass(frozen=True)
class Dataset:
    """A group of tables, including one ad history table and its staging table."""

    root: Location
    qualified_name: str
    layout: Layout

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the tables."""
        return self.root.spark

    @property
    def history(self) -> Table:
        """The table that syncs merge into."""
        return self.table(HISTORY_TABLE, self.layout)

    @property
    def staging(self) -> Table:
        """The table that holds the latest non-empty batch."""
        return self.table(STAGING_TABLE)

    def table(self, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return the named table. If it does not exist yet, it will use `layout` when created."""
        return Table(
            self.root / _to_safe_dir_name(name), f"{self.qualified_name}.{name}", layout
        )

    def quarantine_table(self, name: str) -> Table:
        """Return the table `quarantine_<name>`, partitioned by `load_id`."""
        return self.table(f"quarantine_{name}", Layout("load_id"))

    def quarantine(self, name: str, rows: DataFrame, load_id: Column | int) -> int:
        """Write rows to the named `quarantine_table` and return the row count.

        The `load_id` partition is overwritten, so rerunning a load is idempotent.
        """
        table = self.quarantine_table(name)
        result = table.overwrite_parts(
            rows.withColumn("load_id", F.lit(load_id).cast("bigint"))
        )
        log.info("%s: set aside %d rows", table.table_id, result.rows)
        return result.rows

    def table_names(self) -> list[str]:
        """Return the names of all fully created tables."""
        names = (
            unquote(dir_name) for dir_name in self.root.entries() if "." not in dir_name
        )
        return sorted(name for name in names if self.table(name).exists())

    def job_folder(self, job_name: str) -> Location:
        """Return the directory for a job's state. It cannot collide with a table directory."""
        return self.root / f"{_to_safe_dir_name(job_name)}.job"

    def exclusive(self) -> AbstractContextManager[None]:
        """Acquire the load lock so that no other load overwrites staging before it is merged."""
        return exclusive(self.job_folder("load"))

    def load(
        self,
        rows: DataFrame,
        name: str,
        mode: Literal["create", "append", "replace"] = "append",
        layout: Layout = UNPARTITIONED,
    ) -> int:
        """Load a DataFrame into the named table and return the number of rows written.

        `layout` specifies the file format, format options and partitioning. Appending to an
        existing table keeps that table's layout.
        """
        table = self.table(name, layout)
        writers = {
            "create": table.create,
            "append": table.append,
            "replace": table.replace,
        }
        if mode not in writers:
            raise ValueError(f"mode must be one of {sorted(writers)}, not {mode!r}")
        rows_written = writers[mode](rows).rows
        log.info("%s: %s wrote %d rows", table.table_id, mode, rows_written)
        return rows_written

    def statistics(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return a `Table.statistics` row for each existing table in `names` (default: all)."""
        tables = map(self.table, self.table_names() if names is None else names)
        stats_dfs = [table.statistics() for table in tables if table.exists()]
        if not stats_dfs:
            return self.spark.createDataFrame([], _STATISTICS_SCHEMA)
        return reduce(DataFrame.unionByName, stats_dfs)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a Spark SQL statement that refers to this dataset's tables by unqualified name.

        `:name` markers are bound to `parameters` and never interpolated into the SQL. The temporary
        views exist only while the statement is resolved, so they cannot leak to another dataset.
        """
        referenced_tables = [
            name for name in self.table_names() if name.lower() in statement.lower()
        ]
        with _TEMP_VIEW_LOCK, ExitStack() as stack:
            for name in filter(str.isidentifier, referenced_tables):
                self.table(name).read().createTempView(f"`{name}`")
                stack.callback(self.spark.catalog.dropTempView, name)
            return self.spark.sql(statement, args=dict(parameters or {}))
