"""Turns raw documents into packed training sequences: language, duplicates, secrets, packing.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
but the last return the columns of `documents` and drop any others. Empty input produces empty
output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from adledger.llm.language import identify_languages, fit_language_profiles
from adledger.llm.packing import pack_documents
from adledger.llm.queries import PACKING_END_ID, WORD_VOCABULARY_FILE, read_documents
from adledger.llm.secret_scan import redact_secrets
from adledger.llm.subwords import Vocabulary, vocabulary_path
from adledger.session import build_session
from adledger.sources.scratch import materialize, temporary_folder, create_scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Low enough to accept a text that is evenly split between three languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the corpus languages and set `lang` to the prediction.

    Language profiles are fitted on the documents' own labels, and predictions replace null or
    incorrect labels. Texts that are null, contain no letters or match no profile are dropped.
    If no document has a label, all are dropped.
    """
    predictions = identify_languages(
        docs.select(DOCUMENT_COLUMNS), fit_language_profiles(docs)
    )
    accepted = predictions.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Repeated rows are kept once and rows with a null id are dropped. Null and blank texts are
    not treated as duplicates.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, jaccard_classes(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. Other rows are unchanged."""
    redacted = redact_secrets(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a sequence of at most 4,096 tokens."""
    return pack_documents(
        docs, Vocabulary(spark, vocabulary_path(WORD_VOCABULARY_FILE)), PACKING_END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_class),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir` and return the final stage's output.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read back by
    the next stage. Only the final output is retained.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir / name)
        return materialize(
            last_stage(spark, docs, sf_dir), create_scratch_dir(spark, last_name)
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
