"""Find document boundaries in flat, unindexed token files and count the tokens per document.

These files contain only fixed-width ids, with a separator id after each document. Files are split
into blocks that tasks scan independently, so even a single huge file is processed in parallel. A
document may span many blocks. A prefix scan over one summary row per block gives each block the
number of preceding documents and the start offset of the document that continues into it.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.frames import ColumnBatch, ceil_div, map_partitions
from adledger.sources.scratch import materialize, create_scratch_dir

# One row per segment of a block. `ends` holds the token offset just after each separator. `passed`
# is the number of such offsets in the block's earlier segments, and `passed_end` the last of them.
_SEGMENT_SCHEMA = (
    "path string, block long, file_end long, stretch_end long, "
    "passed long, passed_end long, ends array<long>"
)

# Cap the row size: padding is all separators, and Spark's Parquet reader buffers thousands of rows.
_DOC_ENDS_PER_SEGMENT = 1024


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and byte `length` of matching files without reading them."""
    reader = spark.read.format("binaryFile").options(pathGlobFilter=pattern)
    return (
        reader.option("recursiveFileLookup", True).load(folder).select("path", "length")
    )


def _scan_block(
    block: dict, separator: int, dtype: np.dtype, tokens_per_block: int
) -> Iterator[ColumnBatch]:
    """Scan a block for separators and yield one or more `_SEGMENT_SCHEMA` rows."""
    start = block["block"] * tokens_per_block
    end = min(start + tokens_per_block, block["file_end"])
    path = block["path"]
    fs, path = FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
    with fs.open_input_file(path) as file:
        content = file.read_at((end - start) * dtype.itemsize, start * dtype.itemsize)
    tokens = np.frombuffer(content, dtype, end - start)
    doc_ends = np.flatnonzero(tokens == separator) + (start + 1)
    for offset in range(0, max(len(doc_ends), 1), _DOC_ENDS_PER_SEGMENT):
        segment_doc_ends = doc_ends[offset : offset + _DOC_ENDS_PER_SEGMENT]
        row = block | {
            "stretch_end": (
                segment_doc_ends[-1]
                if offset + len(segment_doc_ends) < len(doc_ends)
                else end
            ),
            "passed": offset,
            "passed_end": doc_ends[offset - 1] if offset else None,
            "ends": segment_doc_ends,
        }
        yield {name: [value] for name, value in row.items()}


def count_document_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_bytes: int = 32 * 2**20
) -> DataFrame:
    """Return one row per document in the token files, given their `path` and `length` in bytes.

    The output columns are `path`, `document` (0-based index within the file), `start` (token
    offset), `n_tokens` (excluding the separator) and `terminated`. Consecutive separators delimit
    an empty document. Tokens after the last separator form an unterminated document, and trailing
    bytes after the last complete token are ignored. Empty files and rows with a null path or
    length yield no documents, and duplicate paths are read once. Paths must be URIs that PyArrow
    can open on the executors; `dtype` is the NumPy dtype giving the ids' width and byte order.
    """
    spark, dtype = files.sparkSession, np.dtype(dtype)
    tokens_per_block = block_bytes // dtype.itemsize
    if (
        tokens_per_block < 1
        or not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max
    ):
        raise ValueError(f"a block must hold a token, and {dtype} the separator")
    blocks = (
        files.filter(F.col("path").isNotNull() & (F.col("length") >= dtype.itemsize))
        .groupBy("path")
        .agg(F.expr(f"max(length) div {dtype.itemsize}").alias("file_end"))
        .withColumn("last", ceil_div(F.col("file_end"), tokens_per_block) - 1)
        .select(
            "path", "file_end", F.explode(F.sequence(F.lit(0), "last")).alias("block")
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield from _scan_block(block, separator, dtype, tokens_per_block)

    # Set the partition count explicitly: Spark sees only small metadata rows, not the bytes to read.
    partitioned_blocks = blocks.repartition(
        max(blocks.count() // 2, 1), "path", "block"
    )
    segments = materialize(
        map_partitions(partitioned_blocks, scan_partition, _SEGMENT_SCHEMA),
        create_scratch_dir(spark, "separators"),
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = segments.groupBy("path", "block").agg(
        F.sum(F.size("ends")).alias("found"),
        F.max(F.array_max("ends")).alias("last_end"),
    )
    block_offsets = block_summaries.select(
        "path",
        "block",
        F.coalesce(F.sum("found").over(preceding_window), F.lit(0)).alias("before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(0)).alias(
            "open_since"
        ),
    )

    first_doc_start = F.coalesce("passed_end", "open_since")
    # Treat end of file as an implicit separator for a trailing unterminated document.
    has_unterminated_doc = (F.col("stretch_end") == F.col("file_end")) & (
        F.greatest(first_doc_start, F.array_max("ends")) < F.col("file_end")
    )
    ends = F.when(
        has_unterminated_doc, F.array_append("ends", F.col("file_end") + 1)
    ).otherwise(F.col("ends"))
    starts = F.slice(F.array_prepend("ends", first_doc_start), 1, F.size("ends"))
    return (
        segments.join(block_offsets, ["path", "block"])
        .withColumn("ends", ends)
        .select(
            "*",
            F.posexplode(
                F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
            ),
        )
        .select(
            "path",
            (F.col("before") + F.col("passed") + F.col("pos")).alias("document"),
            F.col("col.start").alias("start"),
            (F.col("col.end") - F.col("col.start") - 1).alias("n_tokens"),
            (F.col("col.end") <= F.col("file_end")).alias("terminated"),
        )
    )


def aggregate_token_counts(counts: DataFrame, by: str = "path") -> DataFrame:
    """Aggregate `count_document_tokens` output into document count, token total and max length."""
    return counts.groupBy(by).agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
