"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import reports
from adledger.operators.requests import RequestLimits
from adledger.plans.backfill import backfill
from adledger.plans.event_load import load_events
from adledger.plans.maintenance import (
    SUMMARY_TABLE,
    refresh_stale_partitions,
    repair_history,
)
from adledger.plans.merge import merge_staging, preview_staging_merge
from adledger.plans.requests import (
    RunResult,
    SyncRequest,
    get_latest_request,
    read_requests,
)
from adledger.plans.rollback import roll_back
from adledger.plans.stage import stage_run
from adledger.plans.sync import (
    SyncFailedError,
    catch_up,
    build_load_reports,
    serve,
    sync,
    get_pending_requests,
)
from adledger.queries import get_query_registry
from adledger.schemas import DEFAULT_DATASET
from adledger.session import build_session
from adledger.sources.body_files import read_body_files
from adledger.sources.export import JSON_LINES, export_accepted, read_export
from adledger.sources.inputs import DataFolder
from adledger.sources.layout import BY_DAY, BY_MONTH, UNPARTITIONED
from adledger.sources.service import DEFAULT_CONNECTIONS, LiveService
from adledger.sources.transport import HttpTransport
from adledger.sources.warehouse import HISTORY_TABLE, STAGING_TABLE, Dataset, Warehouse
from adledger.streaming import events, responses, summary

log = logging.getLogger(__name__)

_LAYOUTS = {"month": BY_MONTH, "day": BY_DAY}
_REQUEST_OPTIONS = (
    "days_back",
    "use_bulk",
    "dataset_id",
    "project_id",
    "first_day",
    "last_day",
)

# Campaign names can be very long, so printed reports truncate them to this many characters.
_NAME_COLUMN_WIDTH = 48

# Maps each streaming job name to its start function and source table.
_STREAMING_JOBS = {
    "history": (responses.start_history_sync, "insight_responses"),
    "records": (responses.start_record_log, "insight_responses"),
    "health": (responses.start_health_watch, "insight_responses"),
    "summary": (summary.start_campaign_summary, "load_archive"),
    "events": (events.start_ad_day_rollup, "delivery_events"),
}


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, layout=_LAYOUTS[args.partition_by])


def _get_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    return _get_warehouse(spark, args).dataset(
        args.dataset_id or DEFAULT_DATASET, args.project_id
    )


def _build_service(args: Namespace) -> LiveService:
    limits = RequestLimits(
        args.batch_size, args.days_per_request, args.listing_size, args.page_size
    )
    transport = HttpTransport.from_environment()
    return LiveService(transport, args.pause, args.connections, limits, args.retries)


def _apply_cli_options(request: SyncRequest, args: Namespace) -> SyncRequest:
    options = {name: getattr(args, name, None) for name in _REQUEST_OPTIONS}
    return replace(request, **{name: v for name, v in options.items() if v is not None})


def _load_landed_request(landing: DataFolder, args: Namespace) -> SyncRequest:
    runs_df = landing.requests()
    if args.run_id is not None:
        runs_df = runs_df.filter(F.col("run_id") == args.run_id)
    request = get_latest_request(runs_df)
    if request is None:
        raise SystemExit(f"no such run has landed in {args.data}")
    return _apply_cli_options(request, args)


def _print_json(payload: dict[str, Any]) -> None:
    print(json.dumps(payload, default=str))


def _print_results(results: Sequence[RunResult]) -> int:
    for result in results:
        _print_json(asdict(result))
    return int(any(result.status == "error" for result in results))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _cmd_sync(spark: SparkSession, args: Namespace) -> int:
    """Fetch a lookback window from the API, merge it into the history table, and print reports."""
    landing = DataFolder(spark, args.data)
    warehouse = _get_warehouse(spark, args)
    if args.landed or args.run_id is not None:
        request = _load_landed_request(landing, args)
        service = None
    else:
        request = _apply_cli_options(SyncRequest(), args)
        service = _build_service(args)
    try:
        result = sync(
            request, landing, warehouse, service, args.gaps_only, args.advertisers
        )
    except SyncFailedError as exc:
        log.exception("run %d failed", request.run_id)
        result = exc.result
    if result.merged:
        load_reports = build_load_reports(
            warehouse.dataset(request.dataset_id, request.project_id)
        )
        load_reports.statistics.show(truncate=False)
        load_reports.coverage.show()
        load_reports.top_campaign_days.show(truncate=_NAME_COLUMN_WIDTH)
    return _print_results([result])


def _cmd_serve(spark: SparkSession, args: Namespace) -> int:
    """Sync each pending landed run into its target dataset."""
    landing = DataFolder(spark, args.data)
    warehouse = _get_warehouse(spark, args)
    pending_requests = get_pending_requests(
        read_requests(landing.requests()), warehouse
    )
    return _print_results(serve(pending_requests, landing, warehouse))


def _cmd_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Apply all landed runs to one dataset in a single merge, ignoring their target datasets."""
    landing = DataFolder(spark, args.data)
    requests = read_requests(landing.requests())
    catch_up(requests, landing, _get_dataset(spark, args))
    _print_json({"runs": len(requests)})


def _cmd_stage(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a staging table with the records of a landed run, without merging."""
    landing = DataFolder(spark, args.data)
    request = _load_landed_request(landing, args)
    dataset = _get_warehouse(spark, args).dataset(
        request.dataset_id, request.project_id
    )
    _print_json(asdict(stage_run(request, landing, dataset, args.staging)))


def _cmd_preview(spark: SparkSession, args: Namespace) -> None:
    """Dry-run the merge of a staging table and show its effect on each key."""
    dataset = _get_dataset(spark, args)
    _write_or_show(
        preview_staging_merge(
            dataset.table(args.staging).read(), dataset.table(args.target)
        ),
        args,
    )


def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a staging table into a history table."""
    dataset = _get_dataset(spark, args)
    with dataset.exclusive():
        report = merge_staging(
            dataset.table(args.staging), dataset, args.target, args.strict
        )
    if args.summary:
        refresh_stale_partitions(dataset.table(args.target), dataset, args.summary)
    _print_json(asdict(report))


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Load arbitrary data files into a named table."""
    df = spark.read.load(
        args.path, args.read_format, args.schema, **dict(args.read_option)
    )
    base_layout = (
        _LAYOUTS[args.partition_by] if ("date", "date") in df.dtypes else UNPARTITIONED
    )
    layout = replace(base_layout, format=args.format, options=dict(args.option))
    _print_json(
        {"rows": _get_dataset(spark, args).load(df, args.table, args.mode, layout)}
    )


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history table from archived batches, or resume an interrupted backfill."""
    archive_df = DataFolder(spark, args.data).archive()
    merged_batches = backfill(
        archive_df, _get_dataset(spark, args), batches_per_merge=args.batches_per_merge
    )
    _print_json({"merged_batches": len(merged_batches)})


def _cmd_load_events(spark: SparkSession, args: Namespace) -> None:
    """Build ad-day facts from delivery events and merge them into the history table."""
    data_folder = DataFolder(spark, args.data)
    merged_count = load_events(
        data_folder.events(), data_folder.catalog(), _get_dataset(spark, args)
    )
    _print_json({"merged_rows": merged_count})


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Quarantine history rows with duplicate or null keys."""
    _print_json({"removed_rows": repair_history(_get_dataset(spark, args))})


def _cmd_roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll a history table back to a point in time using the archived batches."""
    archive_df = DataFolder(spark, args.data).archive()
    _print_json(
        roll_back(
            _get_dataset(spark, args), archive_df, args.as_of, args.table
        )._asdict()
    )


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stale partitions of a campaign summary table."""
    dataset = _get_dataset(spark, args)
    _print_json(
        {
            "parts": refresh_stale_partitions(
                dataset.table(args.table), dataset, args.summary
            )
        }
    )


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Export the accepted responses as JSON Lines."""
    export_table = _get_dataset(spark, args).table(args.table, JSON_LINES)
    line_count = export_accepted(DataFolder(spark, args.data).responses(), export_table)
    _print_json({"folder": str(export_table.data), "lines": line_count})


def _cmd_land_export(spark: SparkSession, args: Namespace) -> None:
    """Land exported responses in a data folder so they can be replayed without calling the API."""
    export_table = _get_dataset(spark, args).table(args.table)
    DataFolder(spark, args.data).land("insight_responses", read_export(export_table))


def _cmd_land_files(spark: SparkSession, args: Namespace) -> None:
    """Land externally fetched JSON bodies as the responses of a run."""
    responses_df = read_body_files(
        spark, args.path, args.run_id, one_per_line=not args.whole_files
    )
    DataFolder(spark, args.data).land("insight_responses", responses_df)


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over incoming files."""
    start_query, source_table = _STREAMING_JOBS[args.job]
    stream_df = DataFolder(spark, args.data).read_stream(
        source_table, args.max_batch_bytes
    )
    start_query(stream_df, _get_dataset(spark, args), args.interval).awaitTermination()


def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Show the totals, coverage and top campaign days of a fact table."""
    table = _get_dataset(spark, args).table(args.table)
    facts_df = table.read_days(*args.days) if args.days else table.read()
    for build_report in (
        reports.load_totals,
        reports.coverage,
        reports.top_campaign_days,
    ):
        build_report(facts_df).show(truncate=_NAME_COLUMN_WIDTH)


def _cmd_tables(spark: SparkSession, args: Namespace) -> None:
    """Show the timestamps, row count and size in bytes of each table in a dataset."""
    _write_or_show(_get_dataset(spark, args).statistics(), args)


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against a dataset's tables."""
    _write_or_show(
        _get_dataset(spark, args).sql(args.statement, dict(args.parameter)), args
    )


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    _write_or_show(get_query_registry()[args.name](spark, args.data), args)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    data_parser = ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="the folder of input tables; runs land here"
    )

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the root folder of stored tables"
    )
    warehouse_parser.add_argument("--project", dest="project_id")
    warehouse_parser.add_argument(
        "--dataset", dest="dataset_id", help=f"default: {DEFAULT_DATASET}"
    )
    warehouse_parser.add_argument(
        "--partition-by", choices=_LAYOUTS, default="day", help="for new tables"
    )

    tables_parser = ArgumentParser(add_help=False)
    tables_parser.add_argument(
        "--staging", default=STAGING_TABLE, help="the table to merge from"
    )
    tables_parser.add_argument(
        "--target", default=HISTORY_TABLE, help="the table to merge into"
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="else print this many rows"
    )

    parser = ArgumentParser(
        prog="adledger", description="Daily ad performance on Spark."
    )
    parser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    parser.add_argument(
        "--log-level", choices=("INFO", "WARNING", "ERROR"), default="INFO"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    sync_parser = add_command("sync", _cmd_sync, data_parser, warehouse_parser)
    add_source_arg = sync_parser.add_mutually_exclusive_group().add_argument
    add_source_arg(
        "--landed",
        action="store_true",
        help="sync the last landed run and fetch nothing",
    )
    add_source_arg("--run-id", type=int, help="sync this landed run and fetch nothing")
    add_source_arg(
        "--gaps-only",
        action="store_true",
        help="fetch only days that no answer covers yet",
    )
    add_source_arg(
        "--advertisers",
        nargs="+",
        metavar="ID",
        help="fetch only these, without a listing",
    )
    add_arg = sync_parser.add_argument
    add_arg(
        "--from",
        dest="first_day",
        type=date.fromisoformat,
        help="in place of --days-back",
    )
    add_arg("--to", dest="last_day", type=date.fromisoformat, help="default: today")
    add_arg("--days-back", type=int, help="default: 30")
    add_arg(
        "--bulk", dest="use_bulk", action=BooleanOptionalAction, help="default: --bulk"
    )
    add_arg(
        "--retries",
        type=int,
        default=0,
        help="after a timeout, rate limit or server fault",
    )
    add_arg("--pause", type=float, default=1.0, help="seconds between requests")
    add_arg(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="tasks that send requests",
    )
    add_arg(
        "--listing-size",
        type=int,
        default=RequestLimits.listing,
        help="advertisers per page",
    )
    add_arg(
        "--batch-size",
        type=int,
        default=RequestLimits.advertisers,
        help="per bulk request",
    )
    add_arg(
        "--page-size", type=int, default=RequestLimits.page, help="records per page"
    )
    add_arg(
        "--days-per-request", type=int, help="split the window into requests this long"
    )

    add_command("serve", _cmd_serve, data_parser, warehouse_parser)
    add_command("catch-up", _cmd_catch_up, data_parser, warehouse_parser)

    add_arg = add_command(
        "stage", _cmd_stage, data_parser, warehouse_parser
    ).add_argument
    add_arg("--run-id", type=int, help="default: the last landed run")
    add_arg("--days-back", type=int, help="default: the run's own")
    add_arg("--staging", default=STAGING_TABLE, help="the table to replace")

    add_command("preview", _cmd_preview, warehouse_parser, tables_parser, output_parser)

    add_arg = add_command(
        "merge", _cmd_merge, warehouse_parser, tables_parser
    ).add_argument
    add_arg("--strict", action="store_true", help="refuse metrics that are no numbers")
    add_arg(
        "--summary", metavar="TABLE", help="refresh the campaign summary in this table"
    )

    add_arg = add_command("load", _cmd_load, warehouse_parser).add_argument
    add_arg("path", help="the files to read")
    add_arg("table", help="partitioned if it has a DATE column named date")
    add_arg("--mode", choices=("create", "append", "replace"), default="append")
    add_arg("--read-format", default="parquet")
    add_arg("--read-option", **key_value_kwargs, help="an option of Spark's reader")
    add_arg("--schema", help="the files' columns, such as 'ad_id STRING, cost DOUBLE'")
    add_arg("--format", default="parquet", help="of a new or replaced table")
    add_arg("--option", **key_value_kwargs, help="an option of that format")

    add_arg = add_command(
        "backfill", _cmd_backfill, data_parser, warehouse_parser
    ).add_argument
    add_arg(
        "--batches-per-merge",
        type=int,
        default=1,
        help="more rewrite each day less often",
    )

    add_arg = add_command(
        "roll-back", _cmd_roll_back, data_parser, warehouse_parser
    ).add_argument
    add_arg(
        "as_of",
        type=datetime.fromisoformat,
        help="with its offset, such as 2024-05-19T00:00Z",
    )
    add_arg("--table", default=HISTORY_TABLE)

    add_command("load-events", _cmd_load_events, data_parser, warehouse_parser)
    add_command("repair", _cmd_repair, warehouse_parser)
    for name, handler in (("export", _cmd_export), ("land-export", _cmd_land_export)):
        add_command(name, handler, data_parser, warehouse_parser).add_argument(
            "--table", default="accepted_responses"
        )

    add_arg = add_command("land-files", _cmd_land_files, data_parser).add_argument
    add_arg("path", help="files with one JSON body per line")
    add_arg("--run-id", type=int, required=True)
    add_arg("--whole-files", action="store_true", help="each file is one body")

    add_arg = add_command("refresh", _cmd_refresh, warehouse_parser).add_argument
    add_arg("--table", default=HISTORY_TABLE, help="the history")
    add_arg("--summary", default=SUMMARY_TABLE, help="the table that holds its summary")

    add_arg = add_command(
        "stream", _cmd_stream, data_parser, warehouse_parser
    ).add_argument
    add_arg("job", choices=_STREAMING_JOBS)
    add_arg("--interval", help="keep running at this pace, such as '10 minutes'")
    add_arg("--max-batch-bytes", type=int)

    add_arg = add_command("report", _cmd_report, warehouse_parser).add_argument
    add_arg("--table", default=STAGING_TABLE)
    add_arg("--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST"))

    add_command("tables", _cmd_tables, warehouse_parser, output_parser)

    add_arg = add_command("sql", _cmd_sql, warehouse_parser, output_parser).add_argument
    add_arg("statement")
    add_arg("--parameter", **key_value_kwargs, help="the value of :NAME")

    query_subparsers = add_command("query", _cmd_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in get_query_registry().items():
        query_subparsers.add_parser(
            name,
            parents=[data_parser, output_parser],
            help=query.__doc__.partition("\n")[0],
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if any sync run failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adledger").setLevel(args.log_level)
    return args.run(spark or build_session(dict(args.conf)), args) or 0
