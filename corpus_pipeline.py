"""Pipeline from raw documents to token ids: filter out toxic, near-duplicate and
benchmark-contaminated documents, redact secrets, and tokenize the rest.

Each stage is a function of (spark, docs, sf_dir), where sf_dir is the data directory that also
contains the labels and the benchmark. Every stage except the last returns a documents DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from deckvision.llm import queries
from deckvision.llm.decontamination import decontaminate
from deckvision.llm.pieces import encode_documents
from deckvision.llm.rows import unique_column_name
from deckvision.llm.secret_scans import redact_secrets
from deckvision.llm.simhash import drop_near_duplicates
from deckvision.llm.staging import discarding_results, store
from deckvision.llm.toxicity import drop_toxic
from deckvision.llm.vocabularies import Vocabulary
from deckvision.runtime import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose toxicity score is at or above the threshold.

    Null and empty texts are scored as non-toxic, long texts are scored in full, and duplicate rows
    get the same result. Other columns pass through regardless of name. Empty input returns no rows.
    """
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group; null ids sort last.

    Exact duplicates are also removed, long texts are compared in full, and null and empty texts
    form one group. Other columns pass through regardless of name. Empty input returns no rows.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 60% of a benchmark item.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same
    result. Other columns pass through regardless of name. Empty input returns no rows.
    """
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, using the ``source`` column as the document path.

    All rows are kept, including duplicates, and n_chars is adjusted by the change in text length.
    Nulls stay null, long texts are scanned in full, and a tied classifier vote counts as a secret.
    Other columns pass through regardless of name. Empty input returns no rows.
    """
    length_col = unique_column_name(docs, "length_before")
    with_length_df = docs.withColumn(length_col, length("text"))
    redacted_df = redact_secrets(
        with_length_df, queries.train_default_secret_forest(spark), path="source"
    )
    length_delta = coalesce(length("text") - col(length_col), lit(0))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        length_col
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into (doc_id, ids, n_tokens, is_lossless); duplicates encode identically.

    Null and empty texts produce no ids, and long texts are encoded in full. Other columns are
    dropped regardless of name. Empty input returns no rows.
    """
    return encode_documents(
        docs, Vocabulary.read(queries.PIECE_VOCABULARY), queries.MERGE_DROPOUT
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", remove_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Empty input returns no rows.

    Each stage's output is written as Parquet to shared storage and read back by the next, so losing
    an executor recomputes at most part of one stage. Only the final output is retained.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with discarding_results(spark):
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return store(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "tokens")
        )
