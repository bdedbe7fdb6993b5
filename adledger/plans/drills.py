"""Fault injection for recovery drills: fail a job mid-write to verify that a rerun recovers."""

from typing import NoReturn

from pyspark.sql import functions as F

from adledger.sources.tables import RewriteSpec, Table


class InjectedFailure(Exception):
    """Raised to simulate a job failure during a recovery drill."""


class FaultInjectingTable(Table):
    """A fact table whose next rewrite fails with old rows deleted and new rows partially written."""

    def __init__(self, table: Table):
        super().__init__(table.root, table.table_id, table.layout())

    def publish(self, rewrite: RewriteSpec) -> NoReturn:
        """Overwrite the earliest date's partition with only that date's rows, then fail."""
        rows = rewrite.rows()
        first_day_rows = rows.filter(
            F.col("date") == rows.select(F.min("date")).scalar()
        )
        rewrite.definition.write(first_day_rows, self.data, "overwrite_parts")
        raise InjectedFailure(self.table_id)
