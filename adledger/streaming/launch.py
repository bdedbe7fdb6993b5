"""Stream writer setup, with each job's checkpoint stored alongside its output tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adledger.sources.warehouse import Dataset


def build_stream_writer(
    stream_df: DataFrame, dataset: Dataset, job_name: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer that resumes from the dataset's checkpoint for `job_name`.

    With an `interval` such as `10 minutes`, the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = str(dataset.job_folder(job_name))
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
