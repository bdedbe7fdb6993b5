"""Packs documents into fixed-capacity training sequences, splitting only those that exceed it.

The whole corpus is treated as one bin-packing problem. Spark builds a histogram of piece lengths,
`packing_plan` computes a plan from it, and each piece is assigned a slot by its rank among the
pieces of the same length.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adledger.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from adledger.llm.frames import (
    ColumnBatch,
    column_ddl,
    map_texts,
    hash_bucket,
    sanitize_text,
)
from adledger.llm.packing_plan import SLOT_SCHEMA, plan_patterns, generate_slots
from adledger.llm.subwords import Vocabulary
from adledger.sources.inputs import create_local_df
from adledger.sources.scratch import materialize, create_scratch_dir

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def _split_into_pieces(
    batch: pa.RecordBatch, vocabulary: Vocabulary, end_id: int, capacity: int
) -> ColumnBatch:
    token_ids = vocabulary.encoder.encode(batch["text"]).ended_with(end_id)
    piece_counts = -(-token_ids.lengths // capacity)
    rows = np.repeat(np.arange(len(batch)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_ids.lengths[rows] - piece_indices * capacity, capacity)
    pieces = RaggedArray(
        token_ids.values.astype("<i4", copy=False), lengths_to_offsets(lengths)
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": lengths,
        "ids_crc32": [zlib.crc32(ids) for ids in pieces.rows()],
        "ids": pieces.to_arrow(),
    }


def _rank_within_length(pieces: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add `rank`, the zero-based index of each piece among the pieces of the same length.

    To avoid skew, the n pieces of a length are ranked within about sqrt(n) hash buckets and offset
    by the cumulative bucket sizes, so no window partition holds more than about sqrt(n) rows, even
    for the most common length.
    """
    bucket_counts = create_local_df(
        pieces.sparkSession,
        [
            {"length": length, "shares": math.isqrt(count)}
            for length, count in length_counts.items()
        ],
        StructType.fromDDL("length long, shares long"),
    )
    key_columns = ["doc_id", "piece", "ids_crc32"]
    bucketed = pieces.join(F.broadcast(bucket_counts), "length").withColumn(
        "share", hash_bucket(F.struct(*key_columns), F.col("shares"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    bucket_sizes = bucketed.groupBy("length", "share").count()
    bucket_offsets = bucket_sizes.select(
        "length", "share", (running_total - F.col("count")).alias("before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "share").orderBy(*key_columns)
    )
    return bucketed.join(bucket_offsets, ["length", "share"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    with_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document piece, with the sequence and offset at which it is packed.

    A document is encoded as its subword ids followed by `end_id`, so a null or empty text is one
    token. Only documents longer than `capacity` are split, into full pieces and a remainder. The
    columns are `doc_id`, `piece` (zero-based), `start` (within the document), `length`, `ids_crc32`
    (over little-endian 32-bit ids), `ids` (if `with_ids` is set), `sequence_id` and `offset`.
    Sequences are numbered from 0 and have no gaps. Every row is packed, including duplicates and
    rows with a null id, and packing is deterministic. Empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    schema = f"{column_ddl(texts, 'doc_id')}, {_PIECE_SCHEMA}{', ids array<int>' if with_ids else ''}"
    pieces = materialize(
        map_texts(
            texts,
            lambda batch: _split_into_pieces(batch, vocabulary, end_id, capacity),
            schema,
        ),
        create_scratch_dir(spark, "pieces"),
    )
    # Safe to collect: there are at most `capacity` lengths, which also bounds the number of slots.
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = list(generate_slots(plan_patterns(length_counts, capacity)))
    rank_in_slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + rank_in_slot % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(pieces, length_counts)
        .join(
            F.broadcast(create_local_df(spark, slots, StructType.fromDDL(SLOT_SCHEMA))),
            "length",
        )
        .filter((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            *pieces.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed `with_ids` into each sequence's `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("members.ids").alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )
