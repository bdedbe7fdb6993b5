"""Export accepted responses as JSON Lines and read them back to replay a sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adledger import schemas
from adledger.operators.responses import OK, classify
from adledger.sources.layout import TIMESTAMP_OPTIONS, Layout
from adledger.sources.tables import MissingTableError, Table

JSON_LINES = Layout(format="text")

_ENVELOPE_FIELDS = [field for field in schemas.RESPONSES if field.name != "body"]


def export_accepted(responses_df: DataFrame, export_table: Table) -> int:
    """Overwrite a `JSON_LINES` table with one line per `OK` response and return the row count.

    Each line contains the response columns, with the body under `document`. Line breaks in valid
    JSON are always insignificant whitespace, so they are stripped and the body is copied as text,
    leaving all numbers and fields unchanged.
    """
    accepted_df = classify(responses_df.withColumn("raw", F.col("body"))).filter(
        F.col("status") == OK
    )
    envelope = F.to_json(
        F.struct(*(field.name for field in _ENVELOPE_FIELDS)), TIMESTAMP_OPTIONS
    )
    json_line = F.concat(
        F.left(envelope, F.length(envelope) - 1),
        F.lit(',"document":'),
        F.replace(F.replace("raw", F.lit("\n")), F.lit("\r")),
        F.lit("}"),
    )
    return export_table.replace(
        accepted_df.select(json_line.alias("value")), in_place=True
    ).rows


def read_export(export_table: Table) -> DataFrame:
    """Read exported responses with the same columns as landed ones, so any job can use them."""
    if not export_table.exists():
        raise MissingTableError(export_table.table_id)
    schema = StructType([*_ENVELOPE_FIELDS, StructField("document", StringType())])
    reader = export_table.spark.read.schema(schema).options(
        mode="FAILFAST", **TIMESTAMP_OPTIONS
    )
    return reader.json(str(export_table.data)).withColumnRenamed("document", "body")
