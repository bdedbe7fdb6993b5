"""Partitioned file-based tables with crash-safe rewrites.

    <table>/table.json   table definition; named creating.json until the data is complete
    <table>/data/        data files written by Spark
    <table>/pending/     rewritten partitions waiting to be published to data/
    <table>/writers/     lease file of the current writer
    <table>/lent/        references to tables whose pending rewrites depend on this table's rows

Spark's overwrite deletes before it renames, so a crash in between would lose the only copy of the
data. A rewrite therefore stages its rows in `pending/` first. Rows added from another table, such
as a staged batch, are already durable there and so are written only once. If publishing is
interrupted, readers see the post-rewrite state and the next writer retries the publish.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import KEY_BUCKET_COLUMN, get_latest_per_key, lookup_join
from adledger.operators.metrics import type_metrics
from adledger.sources.files import Location
from adledger.sources.layout import (
    SINGLE_PARTITION,
    PARTITION_COLUMN,
    UNPARTITIONED,
    TableDefinition,
    Layout,
    WriteMode,
    WriteResult,
    get_partition_dir,
)
from adledger.sources.leases import Lease, exclusive
from adledger.sources.scratch import materialize, stash_measured, temporary_folder

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The table was never created, or the write that populates it did not complete."""


class TableExistsError(RuntimeError):
    """The table to be created already exists."""


class UnmanagedFolderError(RuntimeError):
    """The table path contains files not managed by this library, which are left untouched."""


class SchemaMismatchError(ValueError):
    """The DataFrame's column names or types do not match the table schema."""


class LatestRows(NamedTuple):
    """The latest row per key in the table at `root`, ranked by the `order` columns.

    If `order` is empty, all rows are included without deduplication.
    """

    root: str
    keys: Sequence[str]
    order: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows, dropping the `order` columns and casting the metrics to their types."""
        df = Table(Location(spark, self.root), self.root).read()
        if self.order:
            df = get_latest_per_key(df, self.keys, self.order).drop(*self.order)
        return type_metrics(df)


class RewriteSpec(NamedTuple):
    """A staged rewrite of the partitions in `replaced`, or of the whole table if that is None."""

    folder: Location
    definition: TableDefinition
    replaced: list[str] | None
    adding: LatestRows | None

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the new rows with their partition column, optionally only for `partitions`."""
        staged_df = self.definition.read(self.folder / "rows", partitions)
        if self.adding is None:
            return staged_df
        spark = self.folder.spark
        keys = self.adding.keys
        excluded_keys_dir = self.folder / "withheld"
        added_df = self.adding.read(spark)
        if excluded_keys_dir.exists():
            reader = spark.read.schema(added_df.select(*keys).schema)
            added_df = lookup_join(
                added_df, reader.parquet(str(excluded_keys_dir)), keys, "left_anti"
            )
        added_df = self.definition.arrange(added_df)
        return staged_df.unionByName(
            added_df
            if partitions is None
            else added_df.filter(F.col(PARTITION_COLUMN).isin(*partitions))
        )


class Table:
    """A named table at a location. `layout` takes effect when the table is created or replaced."""

    def __init__(self, root: Location, table_id: str, layout: Layout = UNPARTITIONED):
        self.spark = root.spark
        self.root = root
        self.table_id = table_id
        self._new_layout = layout
        self.data = root / "data"
        self._definition_file = root / "table.json"
        self._announcement = root / "creating.json"
        self._lent = root / "lent"

    def exists(self) -> bool:
        """Return whether the table is fully created. Raise if the path is unmanaged or unreadable."""
        entries = self.root.entries().keys() - {"writers"}
        if entries and entries.isdisjoint({"table.json", "creating.json"}):
            raise UnmanagedFolderError(
                f"{self.root} holds files but no table definition"
            )
        return "table.json" in entries

    def definition(self) -> TableDefinition:
        """Return the table's schema, layout and creation time."""
        pending_rewrite = self._unfinished_rewrite()
        return (
            pending_rewrite.definition if pending_rewrite else self._stored_definition()
        )

    def layout(self) -> Layout:
        """Return the table's current layout, or the one it will be created with."""
        return self.definition().layout if self.exists() else self._new_layout

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values that `rows` would be written to."""
        layout = self.layout()
        if layout.split_by is None:
            return [SINGLE_PARTITION]
        return sorted(
            partition for [partition] in rows.select(layout.part()).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` at a cost independent of the others."""
        return self._labelled_rows(partitions).drop(PARTITION_COLUMN)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows whose `date` is in an inclusive range, pruning partitions if possible."""
        layout = self.definition().layout
        partitions = (
            layout.parts_between(start_date, end_date)
            if layout.split_by == "date"
            else None
        )
        return self.read(partitions).filter(F.col("date").between(start_date, end_date))

    def statistics(self) -> DataFrame:
        """Return one row with `table_id`, `created`, `modified`, `num_rows` and `num_bytes`."""
        created_at = F.timestamp_millis(F.lit(self.definition().created_ms))
        row_count_df = self.read().agg(F.count("*").alias("num_rows"))
        return (
            self._files()
            .select("length", "modificationTime")
            .unionByName(row_count_df, allowMissingColumns=True)
            .select(
                F.lit(self.table_id).alias("table_id"),
                created_at.alias("created"),
                F.greatest(created_at, F.max("modificationTime")).alias("modified"),
                F.sum("num_rows").alias("num_rows"),
                zero_if_null(F.sum("length")).alias("num_bytes"),
            )
        )

    def written_at(self) -> dict[str, int]:
        """Return the last write time of each partition that has files, in epoch milliseconds."""
        partition = F.regexp_extract("path", f"/{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1)
        by_partition = self._files().groupBy(
            partition if self.layout().split_by else F.lit(SINGLE_PARTITION)
        )
        return dict(
            by_partition.agg(F.unix_millis(F.max("modificationTime"))).collect()
        )

    def create(self, rows: DataFrame) -> WriteResult:
        """Create the table from `rows`. Raise `TableExistsError` if it already exists."""
        with self._writing() as (definition, _):
            if definition:
                raise TableExistsError(self.table_id)
            return self._create(rows)

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows, matching columns by name. Create the table if it is missing."""
        return self._write_in_place(rows, "append")

    def overwrite_parts(self, rows: DataFrame) -> WriteResult:
        """Overwrite the partitions present in `rows` in place. Create the table if it is missing.

        Use this only for tables that rerunning a job can rebuild. Otherwise use `rewrite`.
        """
        return self._write_in_place(rows, "overwrite_parts")

    def replace(self, rows: DataFrame, in_place: bool = False) -> WriteResult:
        """Replace the table's data, schema and layout. Create the table if it is missing.

        `in_place` writes once instead of twice, but the table is treated as missing until the
        write completes, and remains missing if it fails. Use it only when rerunning a job can
        rebuild the table and `rows` is not read from the table itself.
        """
        with self._writing() as (old_definition, lease):
            if not old_definition:
                return self._create(rows)
            if in_place:
                self._definition_file.rename(self._announcement)
                return self._create(rows, old_definition.created_ms)
            return self._swap_in(
                rows, self._define(rows, old_definition.created_ms), None, lease
            )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        additions: LatestRows | None = None,
        excluded_keys_df: DataFrame | None = None,
    ) -> WriteResult:
        """Rewrite `partitions` by applying `transform` to their rows, leaving other files untouched.

        Rows from `additions` are inserted too, unless their key is in `excluded_keys_df`. They
        must belong to the given partitions.
        """
        with self._writing() as (definition, lease):
            if not definition:
                raise MissingTableError(self.table_id)
            if not partitions:
                return WriteResult(0, [])
            transformed_df = transform(self.read(partitions))
            self._check_columns(transformed_df.drop(KEY_BUCKET_COLUMN), definition)
            return self._swap_in(
                transformed_df,
                definition,
                sorted(partitions),
                lease,
                additions,
                excluded_keys_df,
            )

    def absorb(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> WriteResult:
        """Merge `rows` into the table, rewriting their partitions as `merge_fn(existing, rows)`.

        `rows` is computed once, and a missing table is treated as empty.
        """
        if not self.exists():
            return self.create(merge_fn(rows.limit(0), rows))
        with temporary_folder(self.spark, "arrived") as scratch_dir:
            rows, metrics = stash_measured(
                rows, scratch_dir, parts=F.collect_set(self.layout().part())
            )
            return self.rewrite(
                metrics["parts"], lambda existing_df: merge_fn(existing_df, rows)
            )

    def recover(self) -> None:
        """Complete an interrupted rewrite, if there is one. Every write does this first."""
        with self._writing():
            pass

    def publish(self, rewrite: RewriteSpec) -> WriteResult:
        """Write a pending rewrite to the data directory. This operation is idempotent."""
        definition = rewrite.definition
        df = rewrite.rows()
        if rewrite.replaced is None or definition.layout.split_by is None:
            result = definition.write(df, self.data, "overwrite")
            self._definition_file.write_text(json.dumps(definition.to_dict()))
            return result
        result = definition.write(df, self.data, "overwrite_parts")
        for empty_partition in set(rewrite.replaced) - set(result.parts):
            definition.write(
                df.limit(0), get_partition_dir(self.data, empty_partition), "overwrite"
            )
        return result

    @contextmanager
    def _writing(self) -> Iterator[tuple[TableDefinition | None, Lease]]:
        """Lock the table, recover pending rewrites, and yield its definition (if any) and lease."""
        # Fail on an unmanaged directory before writing a lease file into it.
        self.exists()
        with exclusive(self.root / "writers") as lease:
            dependent_roots = {
                (self._lent / name).read_text() for name in self._lent.entries()
            }
            for root in dependent_roots - {""}:
                dependent_table = Table(Location(self.spark, root), root)
                if dependent_table._unfinished_rewrite():
                    dependent_table.recover()
            pending_rewrite = self._unfinished_rewrite()
            if pending_rewrite:
                self._finish(pending_rewrite)
                log.warning(
                    "finished an interrupted rewrite; %s can go", pending_rewrite.folder
                )
            yield self._stored_definition() if self.exists() else None, lease

    def _define(self, rows: DataFrame, created_ms: int | None) -> TableDefinition:
        created_ms = created_ms or time.time_ns() // 1_000_000
        return TableDefinition(rows.schema.toNullable(), self._new_layout, created_ms)

    def _create(self, rows: DataFrame, created_ms: int | None = None) -> WriteResult:
        definition = self._define(rows, created_ms)
        self._announcement.write_text(json.dumps(definition.to_dict()))
        result = definition.write(definition.arrange(rows), self.data, "overwrite")
        self._announcement.rename(self._definition_file)
        return result

    def _write_in_place(self, rows: DataFrame, mode: WriteMode) -> WriteResult:
        with self._writing() as (definition, _):
            if not definition:
                return self._create(rows)
            self._check_columns(rows, definition)
            return definition.write(definition.arrange(rows), self.data, mode)

    def _swap_in(
        self,
        rows: DataFrame,
        definition: TableDefinition,
        partitions: list[str] | None,
        lease: Lease,
        additions: LatestRows | None = None,
        excluded_keys_df: DataFrame | None = None,
    ) -> WriteResult:
        rewrite_dir = (self.root / "pending").fresh("rewrite")
        try:
            staged = definition.write(
                definition.arrange(rows), rewrite_dir / "rows", "append"
            )
            if partitions is not None and not set(staged.parts) <= set(partitions):
                raise ValueError(
                    f"a rewrite of {partitions} produced rows in {staged.parts}"
                )
            if additions and excluded_keys_df is not None:
                materialize(excluded_keys_df, rewrite_dir / "withheld")
            lease.confirm()
        except Exception:
            rewrite_dir.remove()
            raise
        cleanup_paths = [rewrite_dir]
        if additions:
            cleanup_paths.append(
                (Location(self.spark, additions.root) / "lent").fresh("borrower")
            )
            cleanup_paths[-1].write_text(self.root.uri())
        manifest = {
            "definition": definition.to_dict(),
            "replaced": partitions,
            "adding": additions,
        }
        (rewrite_dir / "ready.json").create_text(json.dumps(manifest))
        published = self._finish(
            RewriteSpec(rewrite_dir, definition, partitions, additions)
        )
        for path in cleanup_paths:
            path.remove()
        log.info(
            "%s: saved %d rows and published %d",
            self.table_id,
            staged.rows,
            published.rows,
        )
        return published

    def _finish(self, rewrite: RewriteSpec) -> WriteResult:
        result = self.publish(rewrite)
        (rewrite.folder / "ready.json").rename(rewrite.folder / "published.json")
        return result

    def _unfinished_rewrite(self) -> RewriteSpec | None:
        for name in (self.root / "pending").entries():
            rewrite_dir = self.root / "pending" / name
            if (rewrite_dir / "ready.json").exists():
                manifest = json.loads((rewrite_dir / "ready.json").read_text())
                definition = TableDefinition.from_dict(manifest["definition"])
                additions = (
                    LatestRows(*manifest["adding"]) if manifest.get("adding") else None
                )
                return RewriteSpec(
                    rewrite_dir, definition, manifest["replaced"], additions
                )
        return None

    def _stored_definition(self) -> TableDefinition:
        if not self.exists():
            raise MissingTableError(self.table_id)
        return TableDefinition.from_dict(json.loads(self._definition_file.read_text()))

    def _files(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(str(self.data))

    def _labelled_rows(self, partitions: Collection[str] | None) -> DataFrame:
        pending_rewrite = self._unfinished_rewrite()
        if not pending_rewrite:
            return self._stored_definition().read(self.data, partitions)
        pending_df = pending_rewrite.rows(partitions)
        if (
            pending_rewrite.replaced is None
            or pending_rewrite.definition.layout.split_by is None
        ):
            return pending_df
        existing_df = pending_rewrite.definition.read(self.data, partitions)
        return existing_df.filter(
            ~F.col(PARTITION_COLUMN).isin(pending_rewrite.replaced)
        ).unionByName(pending_df)

    def _check_columns(self, rows: DataFrame, definition: TableDefinition) -> None:
        expected_fields = {field.simpleString() for field in definition.schema}
        actual_fields = {field.simpleString() for field in rows.schema}
        if actual_fields != expected_fields:
            raise SchemaMismatchError(
                f"rows for {self.table_id} lack {sorted(expected_fields - actual_fields)} "
                f"and add {sorted(actual_fields - expected_fields)}"
            )
