"""Jobs that need only the manifest: ingestion, vocabularies, audits, splits and batches."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from deckvision.functions.scores import safe_divide
from deckvision.operators.batching import assign_batches, shuffle_epoch
from deckvision.operators.ordering import add_row_index
from deckvision.operators.splits import exclude_paths, split_sizes
from deckvision.operators.vocabulary import (
    encode_labels,
    build_first_seen_vocab,
    build_sorted_codes,
    build_sorted_vocab,
)
from deckvision.plans.dataset import Dataset
from deckvision.presets import (
    CARD_PRESET,
    CARD_TARGET,
    DEFAULT_SEED,
    EXCLUDED_PATH_PATTERNS,
    PRESETS,
    RANK_PRESET,
    RANK_TARGET,
    RESNET_PRESET,
    SPLITS,
    SUIT_TARGET,
    TEST,
    TRAIN,
    VALID,
    Preset,
    Target,
)
from deckvision.runtime import run_in_parallel, materialize, repartition_small_scan
from deckvision.sources.manifests import (
    HEADER_NAMES,
    get_invalid_lines,
    get_valid_lines,
    parse_manifests,
    read_manifest_lines,
)
from deckvision.sources.outputs import JobOutputs


def _parse_delivered_manifests(data: Dataset) -> DataFrame:
    return parse_manifests(data.table("manifest_files").select("file_name", "content"))


def read_manifest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse the delivered manifests, or the files in ``csv_dir``, and return each line's status.

    Writes valid lines to the typed ``manifest`` table, and invalid lines to ``quarantine`` with
    their raw text.
    """
    if csv_dir is None:
        lines = materialize(_parse_delivered_manifests(Dataset(spark, data_dir)))
    else:
        lines = read_manifest_lines(spark, csv_dir)
    outputs = JobOutputs(spark, output_dir, "read_manifest_files")
    outputs.write_all(
        manifest=get_valid_lines(lines), quarantine=get_invalid_lines(lines)
    )
    return lines.select("file_name", "line_no", "status", *HEADER_NAMES)


def rank_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered manifest's sorted card types, whose indices are the rank codes."""
    return build_sorted_vocab(Dataset(spark, data_dir).manifest, "card_type")


def card_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card names in first-seen order, and whether each position matches its class index.

    On a mismatch, decoding predictions by position in this list would give the wrong card name.
    """
    manifest = Dataset(spark, data_dir).manifest.withColumnRenamed("filepaths", "path")
    filtered = exclude_paths(manifest, [EXCLUDED_PATH_PATTERNS["output_path"]])
    vocab = build_first_seen_vocab(filtered, "labels", carry=["class_index"])
    return vocab.withColumn(
        "matches_index", col("class_index").eqNullSafe(col("class_id"))
    )


def encode_delivered_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Assign a rank code to each valid delivered line using the existing manifest's vocabulary.

    An unseen card type is flagged or, with ``strict``, raises an error that names it.
    """
    data = Dataset(spark, data_dir)
    lines = get_valid_lines(_parse_delivered_manifests(data)).select(
        "file_name", "line_no", "card_type"
    )
    vocab = build_sorted_codes(data.manifest, "card_type")
    encoded = encode_labels(lines, "card_type", vocab, "rank_code", strict)
    return encoded.withColumn("is_known", col("rank_code").isNotNull())


def audit_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each distinct combination of class index, card name and card type.

    The most frequent complete combination for an in-range index is marked 'main'. Reports and
    predictions assume one name per index; every 'conflict' row violates that assumption.
    """
    columns = "class_index", "labels", "card_type"
    combinations = (
        Dataset(spark, data_dir)
        .manifest.groupBy(*columns)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n"))
    )
    is_complete = reduce(and_, (col(name).isNotNull() for name in columns))
    in_range = col("class_index").between(0, CARD_TARGET.classes - 1)
    main_row_id = min_by("first_row_id", struct(-col("n"), "first_row_id")).alias(
        "main_row_id"
    )
    main_by_class = (
        combinations.filter(is_complete & in_range)
        .groupBy("class_index")
        .agg(main_row_id)
    )
    status = (
        when(~is_complete, "incomplete")
        .when(~in_range, "out_of_range")
        .when(col("first_row_id") == col("main_row_id"), "main")
        .otherwise("conflict")
    )
    joined = combinations.join(broadcast(main_by_class), "class_index", "left")
    return joined.select("first_row_id", *columns, "n", status.alias("status"))


def _rank_and_card_splits(data: Dataset):
    return run_in_parallel(
        data.spark, partial(data.splits, RANK_TARGET), partial(data.splits, CARD_TARGET)
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows kept and rows dropped by each filter, per split, for the rank and card targets."""
    split = when(col("outcome") == "unknown_split", "other").otherwise(col("data_set"))
    rank_outcomes, card_outcomes = (
        splits.outcomes().select(
            lit(splits.target.name).alias("target"), split.alias("split"), "outcome"
        )
        for splits in _rank_and_card_splits(Dataset(spark, data_dir))
    )
    return (
        rank_outcomes.union(card_outcomes)
        .groupBy("target", "split", "outcome")
        .agg(count("*").alias("n"))
    )


def preset_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, complete batches and leftover rows per preset and split."""
    data = Dataset(spark, data_dir)

    def compute_sizes(preset: Preset) -> DataFrame:
        # Validation scores one image at a time, so it has no leftover rows.
        batch_size = when(col("split") == VALID, 1).otherwise(preset.batch_size)
        return split_sizes(data.splits(preset.target).rows()).select(
            lit(preset.name).alias("preset"), "*", batch_size.alias("batch_size")
        )

    size_dfs = run_in_parallel(
        spark, *[partial(compute_sizes, preset) for preset in PRESETS.values()]
    )
    return reduce(DataFrame.union, size_dfs).selectExpr(
        "*", "n div batch_size AS batches", "n % batch_size AS left_over"
    )


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per split and card, including zeros, to show imbalance and missing classes."""
    splits = Dataset(spark, data_dir).splits(CARD_TARGET)
    grid = spark.range(CARD_TARGET.classes, numPartitions=1).select(
        explode(lit(list(SPLITS))).alias("split"), col("id").cast("int").alias("label")
    )
    counts = grid.join(
        split_sizes(splits.rows(), ["label"]), ["split", "label"], "left"
    ).fillna(0)
    counts = counts.withColumn("split_n", F.sum("n").over(Window.partitionBy("split")))
    return counts.select(
        "split",
        "label",
        splits.names.name_of("label").alias("class_name"),
        "n",
        "distinct_paths",
        "split_n",
        safe_divide(col("n"), col("split_n")).alias("share"),
    )


def _prepare_target_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None, target: Target
):
    splits = Dataset(spark, data_dir).splits(target)
    outputs = JobOutputs(spark, output_dir, f"prepare_{target.name}_splits")
    splits_df, _ = run_in_parallel(
        spark,
        lambda: outputs.write("splits", splits.numbered(), partition_by=["split"]),
        lambda: outputs.write_all(
            vocabulary=splits.vocabulary(), set_aside=splits.set_aside()
        ),
    )
    return splits_df


def prepare_rank_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build clean rank splits without jokers. Writes ``splits``, ``vocabulary``, ``set_aside``."""
    return _prepare_target_splits(spark, data_dir, output_dir, RANK_TARGET)


def prepare_card_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build clean splits labelled by card. Writes ``splits``, ``vocabulary`` and ``set_aside``."""
    return _prepare_target_splits(spark, data_dir, output_dir, CARD_TARGET)


def prepare_suit_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build clean splits labelled by suit. Writes ``splits``, ``vocabulary`` and ``set_aside``."""
    return _prepare_target_splits(spark, data_dir, output_dir, SUIT_TARGET)


def shuffled_train_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the complete training batches for the first ``epochs`` epochs, reshuffled per epoch."""
    train = add_row_index(
        Dataset(spark, data_dir).splits(RANK_TARGET).rows(TRAIN).drop("path"),
        ["row_id"],
    )
    epoch_rows = repartition_small_scan(train, "row_id").withColumn(
        "epoch", explode(lit(list(range(epochs))))
    )
    shuffled = shuffle_epoch(epoch_rows, train.count(), seed, "epoch")
    batches = assign_batches(shuffled, RANK_PRESET.batch_size, drop_last=True)
    return batches.select("epoch", "ordinal", "batch_no", "row_id", "label")


def ordered_test_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each preset's test batches in manifest order, flagging unscored trailing rows."""
    splits_by_target = {
        splits.target: splits
        for splits in _rank_and_card_splits(Dataset(spark, data_dir))
    }
    test_dfs = [
        splits_by_target[preset.target]
        .rows(TEST)
        .select(
            lit(preset.name).alias("preset"),
            lit(preset.batch_size).alias("size"),
            "row_id",
        )
        for preset in (RANK_PRESET, RESNET_PRESET, CARD_PRESET)
    ]
    indexed = add_row_index(
        reduce(DataFrame.union, test_dfs), ["row_id"], by=["preset"]
    )
    return assign_batches(indexed, "size").select(
        "preset", "row_id", "ordinal", "batch_no", col("is_complete").alias("is_scored")
    )
