"""Queries that run each operator with its production settings on the full tables of a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Vocabularies are read from
``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    sha2,
    size,
    split,
    try_sum,
)

from deckvision.llm.chat import format_conversations
from deckvision.llm.clustering import cluster_vectors
from deckvision.llm.decontamination import find_contamination
from deckvision.llm.fertility import apply_quality_rules
from deckvision.llm.filter_audit import audit_filters, evaluate_filters
from deckvision.llm.neighbours import find_nearest_neighbours
from deckvision.llm.pieces import encode_documents
from deckvision.llm.rows import body, doc_id
from deckvision.llm.secret_examples import generate_synthetic_findings
from deckvision.llm.secret_scans import SecretForest, scan_secrets, train_secret_forest
from deckvision.llm.simhash import find_near_duplicate_groups
from deckvision.llm.staging import workspace
from deckvision.llm.suffix_arrays import remove_repeated_bytes
from deckvision.llm.suffix_trees import remove_repeated_passages
from deckvision.llm.token_counts import count_tokens
from deckvision.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from deckvision.llm.vocabularies import Vocabulary, extract_whole_words

PIECE_VOCABULARY = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = (PIECE_VOCABULARY, "byte_bpe_multi_50k.tiktoken")

MERGE_DROPOUT = 0.1
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout and verify the round trip."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, Vocabulary.read(PIECE_VOCABULARY), MERGE_DROPOUT)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", hex_fingerprint, "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the toxicity model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def train_default_secret_forest(spark: SparkSession) -> SecretForest:
    """Train a random forest on synthetic findings. The dictionary comes from a public vocabulary,
    so a document's predictions do not depend on the rest of the table."""
    dictionary = extract_whole_words(Vocabulary.read(PIECE_VOCABULARY))
    return train_secret_forest(
        generate_synthetic_findings(spark, dictionary), dictionary
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential in the documents, with the forest's prediction."""
    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(docs, train_default_secret_forest(spark), path="source")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that leak a benchmark item, with the item and the overlapping spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("variant")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes; return counts and a digest of the rest."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its role sequence."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, tokenizer fertility and quality filter result."""
    vocabularies = [Vocabulary.read(name) for name in FERTILITY_VOCABULARIES]
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), vocabularies
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = ["fertility", "judged_by", "outside_bands"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 2,048-token context."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, Vocabulary.read(COUNTING_VOCABULARY))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def text_filters() -> dict[str, Column]:
    """Return failure predicates: A (too short), B (repetitive), C (excess uppercase), D (markup)."""
    text = body()
    words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_distinct, n_uppercase, n_chars = (
        count.cast("long")
        for count in (
            size(words),
            size(array_distinct(words)),
            regexp_count(text, lit("[A-Z]")),
            length(text),
        )
    )
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * n_uppercase > 10 * n_chars,
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per language by every ordering of ``text_filters`` and E (exact
    deduplication), and how many of them are labelled good or toxic."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_flags = labels.groupBy(doc_id()).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    with workspace(docs, "verdicts") as stage:
        filter_results = evaluate_filters(docs, col("lang"), text_filters(), "E", stage)
        labelled = filter_results.join(label_flags, "doc_id", "left")
        return audit_filters(labelled, list("ABCDE"), ["good", "toxic"], separator="")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, k=5
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with inertia metrics and a centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), k=40, dimensions=64, seed=2
    )
    centroid_str = array_join(col("centroid").cast("array<string>"), ",")
    clusters = clustering.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clustering.members.agg(try_sum("distance")).scalar().alias("inertia"),
        sha2(centroid_str, 256).alias("centroid_sha256"),
    )
    members = clustering.members.join(broadcast(clusters), "cluster")
    return members.select(*clustering.members.columns, *clusters.columns[1:])
