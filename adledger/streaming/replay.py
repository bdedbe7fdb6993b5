"""Replay a recorded table through a streaming job, including a restart from its checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adledger.plans.parallel import run_concurrently
from adledger.sources.inputs import DataFolder
from adledger.sources.scratch import temporary_folder
from adledger.sources.warehouse import Dataset

# The column that defines each table's arrival order. These columns are never null.
_ARRIVAL_ORDER_COLUMNS = {
    "insight_responses": "fetched_at",
    "load_archive": "archive_id",
    "delivery_events": "received_at",
}


def replay(
    source: DataFolder,
    table_name: str,
    start_query: Callable[[DataFrame, Dataset], StreamingQuery],
    dataset: Dataset,
) -> None:
    """Stream all rows of the recorded table `table_name` into a dataset using `start_query`.

    The first half, by arrival order, is landed and processed, and the query stops. The second
    half is then landed and the query restarts from its checkpoint. A half may span only some of
    the table's files and leave cores idle, so the second half is staged concurrently.
    """
    df = source.read(table_name)
    arrival_col = F.col(_ARRIVAL_ORDER_COLUMNS[table_name])
    [median] = df.select(F.percentile_approx(arrival_col, 0.5, 100)).first()
    with temporary_folder(source.spark, "landing") as temp_dir:
        landing, staging = (
            DataFolder(source.spark, temp_dir / subdir)
            for subdir in ("landed", "aside")
        )

        def process_available() -> None:
            start_query(landing.read_stream(table_name), dataset).awaitTermination()

        def process_first_half() -> None:
            landing.land(table_name, df.filter(arrival_col <= F.lit(median)))
            process_available()

        second_half = df.filter(arrival_col > F.lit(median))
        run_concurrently(
            source.spark,
            process_first_half,
            lambda: staging.land(table_name, second_half),
        )
        staging.location(table_name).rename(landing.location(table_name) / "later")
        process_available()
