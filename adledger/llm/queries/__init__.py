"""Predefined queries over the `documents` and `embeddings` tables in a data directory.

Queries that can be expressed in SQL have a `.sql` file of the same name in this package.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.embedding_dedup import find_embedding_components
from adledger.llm.frames import is_finite_vector
from adledger.llm.jaccard_join import jaccard_classes
from adledger.llm.language import identify_languages, fit_language_profiles
from adledger.llm.packing import pack_documents
from adledger.llm.personal_data import RULE_BASED_PII_TYPES, find_personal_data
from adledger.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from adledger.llm.segmentation import sample_segmentations
from adledger.llm.subwords import RankVocabulary, Vocabulary, vocabulary_path
from adledger.llm.top_k import top_k_inner_products

# Tokenizer files, relative to TOKENIZER_DIR.
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

PACKING_END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document's ID hashes to the fold that is excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 2, F.lit(False)
    )


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Report each document's `base_kinds` span counts and digest, along with all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return docs.select("doc_id", F.col(spans_col).alias("found"), *extra_cols).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
        *extra_cols,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: known credential patterns and random-looking tokens."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)),
        "secrets",
        list(KNOWN_SECRET_PATTERNS),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, fitting profiles on a 75% split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    predictions_df = identify_languages(
        docs, fit_language_profiles(docs.filter(~F.col("held_out")))
    )
    spans = F.transform(
        "lang_spans", lambda s: F.concat_ws(":", s["lang"], s["start"], s["end"])
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: rule-based matches and spans accepted by the classifier."""
    pii_df = find_personal_data(read_documents(spark, data_dir))
    pii_df = pii_df.withColumn(
        "top_probability", F.array_max("personal_data.probability")
    )
    return _build_span_report(
        pii_df, "personal_data", RULE_BASED_PII_TYPES, "top_probability"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document and verify each by decoding."""
    return sample_segmentations(
        read_documents(spark, data_dir), vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's links and connected component within its label at cosine >= 0.98."""
    return find_embedding_components(read_embeddings(spark, data_dir)).drop("n_rows")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and return each chunk's placement."""
    vocabulary = Vocabulary(spark, vocabulary_path(WORD_VOCABULARY_FILE))
    return pack_documents(read_documents(spark, data_dir), vocabulary, PACKING_END_ID)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product.

    Vectors are first quantised in steps of 1/256.
    """
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite_df = read_embeddings(spark, data_dir).filter(
        is_finite_vector(F.col("embedding"))
    )
    vectors_df = finite_df.select("vec_id", quantised.alias("embedding"))
    return top_k_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )
