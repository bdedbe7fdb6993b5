"""Reader for response bodies saved as plain files outside of a sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import schemas


def read_body_files(
    spark: SparkSession, path: str, run_id: int, one_per_line: bool = True
) -> DataFrame:
    """Read JSON bodies, one per line or one per file, as the responses of a run.

    The file modification time is used as `fetched_at`, so newer files override older ones.
    Request parameters are unknown and left empty. Response IDs depend on how Spark splits the
    files, so write the result to the landing table if they need to be stable.
    """
    bodies_df = spark.read.text(path, wholetext=not one_per_line)
    return (
        bodies_df.filter(F.trim("value") != "")
        .select(
            F.monotonically_increasing_id().alias("response_id"),
            F.lit(run_id).alias("run_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.array().cast("array<string>").alias("advertiser_ids"),
            F.lit(200).alias("http_status"),
            F.col("value").alias("body"),
        )
        .to(schemas.RESPONSES)
    )
