"""Tests for table storage, name escaping, locking, and recovery from interrupted writes."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adledger.plans.drills import InjectedFailure, FaultInjectingTable
from adledger.plans.parallel import run_concurrently
from adledger.sources import leases, scratch
from adledger.sources.export import JSON_LINES, read_export
from adledger.sources.files import Location
from adledger.sources.inputs import DataFolder
from adledger.sources.layout import BY_DAY, BY_MONTH, UNPARTITIONED, Layout
from adledger.sources.tables import (
    UnmanagedFolderError,
    MissingTableError,
    SchemaMismatchError,
    TableExistsError,
)
from adledger.sources.warehouse import Warehouse
from tests.builders import (
    at,
    collect_multiset,
    costs,
    get_data_file_mtimes,
    day,
    collect_dicts,
    fact,
    frame,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse partitioned by month, so that each partition spans several days."""
    return Warehouse(spark, tmp_path / "warehouse", layout=BY_MONTH)


@pytest.fixture(scope="module")
def rows(spark):
    dates = [day(1), day(2), day(40), None]
    return frame(spark, [fact(on=date, cost=1) for date in dates])


def doubled(stored):
    return stored.withColumn("cost", F.col("cost") * 2)


def failing(rows):
    return rows.repartition(2).withColumn(
        "cost", F.raise_error(F.lit("stopped")).cast("double")
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_load_round_trips_in_every_format(spark, dataset, file_format):
    names = ["", None, " outer ", 'a,"b"\\', "two\nlines", "two\r\nlines", "\U0001f600"]
    loaded_at = at(1).replace(microsecond=123456)
    facts_df = frame(
        spark, [fact(ad_name=name, cost=0.1, _loaded_at=loaded_at) for name in names]
    )
    assert dataset.load(
        facts_df, "t", "create", Layout("date", format=file_format)
    ) == len(names)
    assert dataset.load(
        facts_df.select(*reversed(facts_df.columns)), "t", "append"
    ) == len(names)
    assert collect_multiset(dataset.table("t").read()) == collect_multiset(
        facts_df
    ) + collect_multiset(facts_df)


def test_load_rejects_duplicate_create_schema_mismatch_and_unknown_mode(dataset, rows):
    dataset.load(rows, "t", "create")
    with pytest.raises(TableExistsError):
        dataset.load(rows, "t", "create")
    wrong_type_df = rows.withColumn("clicks", F.col("clicks").cast("int"))
    for mismatched_df in (
        rows.drop("cost"),
        rows.withColumn("more", F.lit(1)),
        wrong_type_df,
    ):
        with pytest.raises(SchemaMismatchError):
            dataset.load(mismatched_df, "t", "append")
    with pytest.raises(ValueError, match="mode"):
        dataset.load(rows, "t", "merge")
    assert collect_multiset(dataset.table("t").read()) == collect_multiset(rows)


def test_replace_can_read_from_target_table(dataset, rows):
    dataset.load(rows, "t", "create", BY_MONTH)
    dataset.load(dataset.table("t").read().groupBy("ad_id").count(), "t", "replace")
    assert collect_dicts(dataset.table("t").read()) == [{"ad_id": "a1", "count": 4}]


def test_unmanaged_folder_is_not_treated_as_missing_table(dataset, rows):
    with pytest.raises(MissingTableError):
        dataset.history.read()
    assert dataset.statistics(["ads"]).isEmpty()

    rows.write.parquet(str(dataset.history.data))
    mtimes_before = get_data_file_mtimes(dataset.history)
    for operation in (dataset.history.replace, lambda _: dataset.statistics(["ads"])):
        with pytest.raises(UnmanagedFolderError):
            operation(rows)
    assert get_data_file_mtimes(dataset.history) == mtimes_before


def test_create_rejects_table_with_missing_definition_file(dataset, rows):
    dataset.history.create(rows)
    Path(str(dataset.history.root), "table.json").unlink()
    with pytest.raises(UnmanagedFolderError):
        dataset.history.create(rows)


def test_failed_create_leaves_no_table(dataset, rows):
    with pytest.raises(Exception, match="stopped"):
        dataset.history.create(failing(rows))
    assert not dataset.history.exists() and dataset.table_names() == []
    assert dataset.history.create(rows) == (4, ["2024-01-01", "2024-02-01", "none"])


def test_failed_in_place_replace_leaves_table_missing(dataset, rows):
    dataset.staging.create(rows)
    with pytest.raises(Exception, match="stopped"):
        dataset.staging.replace(failing(rows), in_place=True)
    with pytest.raises(MissingTableError):
        dataset.staging.read()
    assert (
        dataset.staging.replace(rows, in_place=True).rows
        == dataset.staging.read().count()
        == 4
    )


def test_failed_export_cannot_be_read(dataset, rows):
    export = dataset.table("export", JSON_LINES)
    export.create(rows.select("ad_id"))
    with pytest.raises(Exception, match="stopped"):
        export.replace(failing(rows).selectExpr("string(cost)"), in_place=True)
    with pytest.raises(MissingTableError):
        read_export(export)


def test_writer_with_expired_lease_does_not_commit(dataset, rows, monkeypatch):
    partitions = dataset.history.create(rows).parts

    def expire_lease_and_double_cost(df):
        resumed_at = time.time() + leases.LEASE_SECONDS
        monkeypatch.setattr(leases, "time", SimpleNamespace(time=lambda: resumed_at))
        return doubled(df)

    with pytest.raises(leases.LeaseLostError):
        dataset.history.rewrite(partitions, expire_lease_and_double_cost)
    assert collect_multiset(dataset.history.read()) == collect_multiset(rows)


def test_rewrite_modifies_only_target_partitions_and_preserves_creation_time(
    dataset, rows
):
    table = dataset.history
    table.create(rows)
    [stats_before], february_mtimes = collect_dicts(
        table.statistics()
    ), get_data_file_mtimes(table, "2024-02")
    table.rewrite(["2024-01-01"], doubled)

    [stats_after] = collect_dicts(table.statistics())
    assert sorted(cost for _, _, cost in costs(table)) == [1, 1, 2, 2]
    assert february_mtimes and get_data_file_mtimes(table, "2024-02") == february_mtimes
    assert (
        stats_after["created"] == stats_before["created"]
        and stats_after["modified"] > stats_before["modified"]
    )
    assert stats_after["num_bytes"] == sum(
        path.stat().st_size for path in get_data_file_mtimes(table)
    )
    assert not (table.root / "pending").entries()


def test_rewrite_can_empty_a_partition_but_not_write_to_other_partitions(dataset, rows):
    table = dataset.history
    table.create(rows)
    with pytest.raises(ValueError, match="produced rows in"):
        table.rewrite(["none"], lambda df: df.withColumn("date", F.lit(day(40))))
    table.rewrite(["none", "2024-01-01"], lambda df: df.filter(F.col("date") == day(2)))
    assert set(collect_multiset(table.read(), "date")) == {(day(2),), (day(40),)}


def test_rewrite_failure_during_transform_leaves_table_unchanged(dataset, rows):
    dataset.history.create(rows)
    mtimes_before = get_data_file_mtimes(dataset.history)
    with pytest.raises(Exception, match="stopped"):
        dataset.history.rewrite(["2024-01-01"], failing)
    assert get_data_file_mtimes(dataset.history) == mtimes_before
    assert not (dataset.history.root / "pending").entries()


@pytest.mark.parametrize("layout", [UNPARTITIONED, BY_MONTH, BY_DAY])
def test_rewrite_failure_during_commit_loses_no_data(spark, dataset, rows, layout):
    table = dataset.table("t", layout)
    partitions = table.create(rows).parts
    with pytest.raises(InjectedFailure):
        FaultInjectingTable(table).rewrite(partitions, doubled)

    assert collect_multiset(spark.read.parquet(str(table.data)), "cost") != {(2.0,): 4}
    assert collect_multiset(table.read(), "cost") == {(2.0,): 4}
    table.append(rows)
    assert collect_multiset(spark.read.parquet(str(table.data)), "cost") == {
        (2.0,): 4,
        (1.0,): 4,
    }


def test_read_days_prunes_partitions(dataset, rows):
    dataset.history.create(rows)
    for path in get_data_file_mtimes(dataset.history, "2024-02"):
        path.write_text("corrupted on purpose for this test")
    assert collect_multiset(dataset.history.read_days(day(2), day(31)), "date") == {
        (day(2),): 1
    }


@pytest.mark.parametrize("layout", [UNPARTITIONED, BY_MONTH, BY_DAY])
def test_read_days_returns_same_rows_for_every_layout(dataset, rows, layout):
    table = dataset.table("t", layout)
    table.create(rows)
    for start_day, end_day, expected_days in [
        (2, 40, [2, 40]),
        (-70, 1, [1]),
        (99, 200, []),
        (2, 1, []),
    ]:
        result_df = table.read_days(day(start_day), day(end_day))
        assert result_df.schema == rows.schema
        assert collect_multiset(result_df, "date") == {
            (day(n),): 1 for n in expected_days
        }


def test_rewrite_does_not_list_other_partitions(dataset, rows):
    table = dataset.history
    table.create(rows)
    # This extra directory level makes Spark's partition discovery fail if the whole table is listed.
    rows.write.parquet(str(table.data / "stored_part=2030-01-01" / "stray=1"))
    assert table.rewrite(["2024-01-01"], doubled).rows == 2


def test_rewrite_fails_on_corrupt_file_despite_ignore_corrupt_files(
    dataset, rows, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    partitions = dataset.history.create(rows).parts
    for path in get_data_file_mtimes(dataset.history, "2024-02"):
        path.write_text("corrupted on purpose for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        dataset.history.rewrite(partitions, doubled)


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, dataset):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost on purpose")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    table = dataset.table("numbers")
    create_result = table.create(
        inject_task_failures(spark.range(1000, numPartitions=2))
    )
    assert (
        create_result.rows
        == table.rewrite(create_result.parts, inject_task_failures).rows
        == 1000
    )
    assert collect_multiset(table.read()) == collect_multiset(spark.range(1000))


def test_append_ignores_uncommitted_files_from_killed_job(
    spark, tmp_path, dataset, rows
):
    table = dataset.table("t")
    landing = DataFolder(spark, tmp_path / "landing")
    table.create(rows)
    landing.land("ad_history", rows)
    for folder in (table.data, landing.location("ad_history")):
        # The output committer stages a completed task's files here until the job commits.
        rows.write.parquet(str(folder / "_temporary/0/task_1_0001_m_000000"))

    table.append(rows)
    landing.land("ad_history", rows)
    assert (
        collect_multiset(table.read())
        == collect_multiset(landing.history())
        == collect_multiset(rows) + collect_multiset(rows)
    )


def test_special_characters_in_names_cause_no_path_traversal_or_collisions(
    warehouse, rows
):
    names = ["..", "a/b", "a%2Fb", "*", "", "café: [1]"]
    for index, name in enumerate(names):
        warehouse.dataset(name, name).load(
            rows.withColumn("cost", F.lit(index)), "t", "create"
        )
    assert len(list(Path(str(warehouse.root)).glob("*/*/t/table.json"))) == len(names)
    for index, name in enumerate(names):
        assert collect_multiset(
            warehouse.dataset(name, name).table("t").read(), "cost"
        ) == {(index,): 4}


def test_sql_binds_parameters_and_is_scoped_to_its_dataset(warehouse, dataset, rows):
    dataset.history.create(rows)
    statement = "SELECT count(*) FROM ads WHERE ad_id = :ad AND date <= :last"
    assert dataset.sql(statement, {"ad": "a1", "last": day(2)}).collect() == [(2,)]
    assert dataset.sql(statement, {"ad": "' OR '' = '", "last": day(2)}).collect() == [
        (0,)
    ]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.dataset("other").sql("SELECT * FROM ads")


def test_concurrent_writes_are_serialized(spark, dataset, rows):
    partitions = dataset.history.create(rows).parts
    run_concurrently(spark, *[lambda: dataset.history.rewrite(partitions, doubled)] * 3)
    assert collect_multiset(dataset.history.read(), "cost") == {(8.0,): 4}


def test_held_lease_is_renewed_and_stale_lease_expires(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 2)
    monkeypatch.setattr(leases, "PATIENCE_SECONDS", 0)
    stale_lease_file = tmp_path / "claim-of-a-killed-job"
    stale_lease_file.touch()
    os.utime(stale_lease_file, (0, time.time() - 10))
    lease_dir = Location(spark, tmp_path)
    with leases.exclusive(lease_dir):
        time.sleep(2.5)
        with pytest.raises(leases.LeaseTimeoutError), leases.exclusive(lease_dir):
            pass
    assert list(lease_dir.entries()) == [stale_lease_file.name]


def test_scratch_dir_uses_and_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert str(scratch.create_scratch_dir(configured_session, "job")).startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(make_fake_session("yarn"), "job")
