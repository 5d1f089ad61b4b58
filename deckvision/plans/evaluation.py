"""Jobs that evaluate stored models on the labelled dataset."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from deckvision.functions.scores import cross_entropy, percent, top_class
from deckvision.operators.batching import assign_batches, draw_rows
from deckvision.operators.evaluation import evaluate
from deckvision.operators.ordering import add_row_index
from deckvision.operators.pictures import load_images, set_aside
from deckvision.operators.scoring import classify, score_images, score_with_models
from deckvision.operators.splits import prepare_splits
from deckvision.operators.vocabulary import ClassNames, stated_names
from deckvision.operators.weights import CheckpointError
from deckvision.plans.dataset import (
    CARD_SMALL,
    RANK_FULL,
    RANK_SMALL,
    RESNET_SMALL,
    Dataset,
    check_classes,
)
from deckvision.presets import (
    CARD_PRESET,
    CARD_TARGET,
    DEFAULT_SEED,
    RANK_PRESET,
    RANK_TARGET,
    RESNET_PRESET,
    SUIT_TARGET,
    TEST,
    VALID,
    Target,
)
from deckvision.runtime import (
    broadcasting,
    cached,
    run_in_parallel,
    create_local_table,
    materialize,
)
from deckvision.sources.checkpoints import CheckpointStore
from deckvision.sources.outputs import JobOutputs
from deckvision.sources.stored_models import AnyModel
from deckvision.training.samples import staged_samples
from deckvision.training.statistics import score_in_training_mode

SMALL_MODEL_PRESETS = {
    CARD_SMALL: CARD_PRESET,
    RANK_SMALL: RANK_PRESET,
    RESNET_SMALL: RESNET_PRESET,
}
TARGETS_BY_NUM_CLASSES = {
    target.classes: target for target in (RANK_TARGET, CARD_TARGET, SUIT_TARGET)
}

# Limits on the number of checkpoints and their total tensor values per pass over the test images.
CHECKPOINTS_PER_PASS, VALUES_PER_PASS = 32, 2**25

RESCORE_SCHEMA = (
    "checkpoint_id bigint, batch_size int, row_id bigint, is_right boolean, loss double"
)
VALIDATION_SCHEMA = (
    "model_name string, checkpoint_id bigint, epoch int, status string, target string, n bigint, "
    "correct bigint, accuracy_pct double, macro_f1 double, weighted_f1 double"
)


def _write_reports(
    images: DataFrame, model: AnyModel, names: ClassNames, outputs: JobOutputs
) -> dict[str, DataFrame]:
    columns = "row_id", "path", "status", "label", "pred", "pred_name"
    with broadcasting(images.sparkSession, model) as broadcast_model:
        scored = classify(images, broadcast_model, names)
        predictions = outputs.write("predictions", scored.select(*columns))
    return outputs.write_all(
        set_aside=set_aside(predictions, "row_id", "path"),
        **evaluate(predictions, names),
    )


def _evaluate_model(
    data: Dataset, model_name: str, target: Target, output_dir: str | None
) -> DataFrame:
    model, splits = data.model_and_splits(model_name, target)
    images = load_images(splits.rows(VALID), data.images)
    outputs = JobOutputs(data.spark, output_dir, f"evaluate_{target.name}_model")
    tables = _write_reports(images, model, splits.names, outputs)
    overall_accuracy = (
        tables["accuracy"].select("accuracy_pct").scalar().alias("accuracy_pct")
    )
    return tables["class_report"].select(
        "class_id",
        "class_name",
        "support",
        "predicted",
        "correct",
        "prec",
        "recall",
        "f1",
        overall_accuracy,
    )


def evaluate_rank_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    model_name: str = RANK_FULL,
) -> DataFrame:
    """Return the classification report and accuracy of a rank model on the validation split.

    Defaults to the full-size model in ``data_dir``; ``store`` selects another checkpoint store,
    such as a run's directory. Writes ``predictions``, ``set_aside``, ``accuracy``,
    ``confusion_matrix``, ``class_report`` and ``averages``.
    """
    return _evaluate_model(
        Dataset(spark, data_dir, store), model_name, RANK_TARGET, output_dir
    )


def evaluate_card_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    model_name: str = CARD_SMALL,
) -> DataFrame:
    """Evaluate a full-card model. See ``evaluate_rank_model`` for options and outputs."""
    return _evaluate_model(
        Dataset(spark, data_dir, store), model_name, CARD_TARGET, output_dir
    )


def evaluate_resnet_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    model_name: str = RESNET_SMALL,
) -> DataFrame:
    """Evaluate a fine-tuned ResNet. See ``evaluate_rank_model`` for options and outputs."""
    return _evaluate_model(
        Dataset(spark, data_dir, store), model_name, RANK_TARGET, output_dir
    )


def evaluate_stored_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Validate every model in a checkpoint store, or only ``model_name``, without retraining."""
    data = Dataset(spark, data_dir, store)
    return validate_models(
        data.checkpoints, data.manifest, data.images, output_dir, model_name
    )


def validate_models(
    store: CheckpointStore,
    manifest: DataFrame,
    image_files: DataFrame,
    output_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Evaluate each model's best checkpoint on the validation split.

    Returns one ``VALIDATION_SCHEMA`` row per model. The target is inferred from the number of
    output classes; if none matches, the status is 'no_target'. A checkpoint whose tensors do not
    form a valid model gets the status 'broken', or raises if it was requested by ``model_name``.
    For every 'ok' model, the ``evaluate_rank_model`` tables are written to ``checkpoint_id=<id>``.

    Images are decoded once per target. Model size affects only how the model is distributed to
    the executors, never its results.
    """
    spark = store.spark
    outputs = JobOutputs(store.spark, output_dir, "evaluate_stored_runs")
    best_headers = (
        [store.header(model_name)]
        if model_name
        else store.best_headers().toLocalIterator()
    )
    inputs_by_target, rows = {}, []
    with ExitStack() as caches:
        for header in best_headers:
            checkpoint_info = header.model_name, header.checkpoint_id, header.epoch
            try:
                model = store.model(header)
            except CheckpointError:
                if model_name:
                    raise
                rows.append((*checkpoint_info, "broken", *[None] * 6))
                continue
            if (target := TARGETS_BY_NUM_CLASSES.get(model.classes)) is None:
                rows.append((*checkpoint_info, "no_target", *[None] * 6))
                continue
            if target not in inputs_by_target:
                splits = prepare_splits(manifest, target)
                images = caches.enter_context(
                    cached(load_images(splits.rows(VALID), image_files))
                )
                inputs_by_target[target] = images, splits.names
            images, names = inputs_by_target[target]
            report_dir = outputs.path(f"checkpoint_id={header.checkpoint_id}")
            tables = _write_reports(
                images, model, names, JobOutputs(spark, report_dir, checkpoint_info[0])
            )
            f1 = dict(tables["averages"].select("average", "f1").collect())
            metrics = *tables["accuracy"].first(), f1.get("macro"), f1.get("weighted")
            rows.append((*checkpoint_info, "ok", target.name, *metrics))
    return create_local_table(spark, rows, VALIDATION_SCHEMA)


def _load_small_models(data: Dataset, headers: Sequence[Row], dtype) -> list[AnyModel]:
    return [
        check_classes(
            model, header.model_name, SMALL_MODEL_PRESETS[header.model_name].target
        )
        for header, model in zip(headers, data.checkpoints.models(headers, dtype))
    ]


def _load_best_small_models(data: Dataset) -> dict[str, AnyModel]:
    headers = [data.checkpoints.header(name) for name in SMALL_MODEL_PRESETS]
    return dict(zip(SMALL_MODEL_PRESETS, _load_small_models(data, headers, np.float32)))


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the small models' rank predictions pairwise on the validation split.

    Counts how often both, only one or neither model is correct. Each image is decoded once and
    scored by all three models in a single pass.
    """
    data = Dataset(spark, data_dir)
    models, splits, card_types = run_in_parallel(
        spark,
        partial(_load_best_small_models, data),
        partial(data.splits, RANK_TARGET),
        partial(
            stated_names, data.manifest, "class_index", "card_type", CARD_TARGET.classes
        ),
    )
    scored = score_with_models(data.pictures(splits.rows(VALID)), models)
    predictions = scored.select(
        "label", *[top_class(col(name)).alias(name) for name in models]
    )
    predictions = predictions.withColumn(
        CARD_SMALL, splits.names.code_of(card_types.name_of(CARD_SMALL))
    )
    comparisons = [
        _pairwise_comparison_counts(a, b) for a, b in combinations(sorted(models), 2)
    ]
    return predictions.agg(array(*comparisons).alias("duels")).select(inline("duels"))


def _pairwise_comparison_counts(model_a: str, model_b: str) -> Column:
    """Build a struct of aggregate counts comparing two models' prediction columns."""
    a_correct = col(model_a).eqNullSafe(col("label"))
    b_correct = col(model_b).eqNullSafe(col("label"))
    return struct(
        lit(model_a).alias("model_a"),
        lit(model_b).alias("model_b"),
        F.count("*").alias("n"),
        count_if(a_correct & b_correct).alias("both_right"),
        count_if(a_correct & ~b_correct).alias("only_a_right"),
        count_if(~a_correct & b_correct).alias("only_b_right"),
        count_if(~a_correct & ~b_correct).alias("both_wrong"),
        count_if(col(model_a) == col(model_b)).alias("agree"),
    )


def _sample_result_struct(header: Row, logits: Column) -> Column:
    return struct(
        lit(header.checkpoint_id).cast("bigint").alias("checkpoint_id"),
        lit(SMALL_MODEL_PRESETS[header.model_name].batch_size).alias("batch_size"),
        "row_id",
        (top_class(logits) == col("label")).alias("is_right"),
        cross_entropy(logits, col("label")).alias("loss"),
    )


def _rescore(data: Dataset, target: Target) -> DataFrame:
    """Return correctness and loss per test sample for each small-model checkpoint of ``target``."""
    model_names = [
        name for name, preset in SMALL_MODEL_PRESETS.items() if preset.target == target
    ]
    headers = data.checkpoints.headers().filter(col("model_name").isin(model_names))
    result_dfs = [create_local_table(data.spark, [], RESCORE_SCHEMA)]
    with cached(data.pictures(data.splits(target).rows(TEST))) as images:
        for header_batch in data.checkpoints.in_lots(
            headers, VALUES_PER_PASS, CHECKPOINTS_PER_PASS
        ):
            with ExitStack() as broadcasts:
                models = {
                    f"logits_{index}": broadcasts.enter_context(
                        broadcasting(data.spark, model)
                    )
                    for index, model in enumerate(
                        _load_small_models(data, header_batch, np.float64)
                    )
                }
                sample_results = inline(
                    array(*map(_sample_result_struct, header_batch, map(col, models)))
                )
                result_dfs.append(
                    materialize(
                        score_with_models(images, models).select(sample_results)
                    )
                )
    return reduce(DataFrame.union, result_dfs)


def rescore_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all small-model checkpoints on the current test split and flag each model's best.

    The ``batched_`` counts exclude the final incomplete batch, which training never scores.
    """
    data = Dataset(spark, data_dir)
    headers = data.checkpoints.headers().filter(
        col("model_name").isin(*SMALL_MODEL_PRESETS)
    )
    rank_results, card_results = run_in_parallel(
        spark, *[partial(_rescore, data, t) for t in (RANK_TARGET, CARD_TARGET)]
    )
    indexed = add_row_index(
        rank_results.union(card_results), ["row_id"], by=["checkpoint_id"]
    )
    counts = {
        "n": F.count("*"),
        "correct": count_if("is_right"),
        "batched_n": count_if("is_complete"),
        "batched_correct": count_if(col("is_complete") & col("is_right")),
    }
    totals = (
        assign_batches(indexed, "batch_size")
        .groupBy("checkpoint_id")
        .agg(
            avg("loss").alias("mean_loss"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    ranking_window = Window.partitionBy("model_name").orderBy(
        desc("correct"), "epoch", "checkpoint_id"
    )
    rescored = headers.join(totals, "checkpoint_id", "left").fillna(0, list(counts))
    return rescored.select(
        "checkpoint_id",
        "model_name",
        "epoch",
        "n",
        "correct",
        "mean_loss",
        "batched_n",
        "batched_correct",
        (row_number().over(ranking_window) == 1).alias("is_best"),
    )


def sampled_accuracy_estimate(
    spark: SparkSession, data_dir: str, sample_size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the full-size model's accuracy per split from a random sample, to limit cost."""
    data = Dataset(spark, data_dir)
    model, splits = data.model_and_splits(RANK_FULL, RANK_TARGET)
    population = splits.rows().groupBy("split").agg(F.count("*").alias("population"))
    sampled = materialize(draw_rows(splits.rows(), sample_size, seed, ["split"]))
    scored_count = F.count("pred")
    correct_count = count_if(col("pred") == col("label"))
    estimates = (
        classify(load_images(sampled, data.images), model, splits.names)
        .groupBy("split")
        .agg(
            F.count("*").alias("drawn"),
            scored_count.alias("scored"),
            correct_count.alias("correct"),
            try_divide(100 * correct_count, scored_count).alias("accuracy_pct"),
        )
    )
    return population.join(estimates, "split")


def _measure_training_mode_effect(data: Dataset, model_name: str) -> DataFrame:
    preset = SMALL_MODEL_PRESETS[model_name]
    model, splits = data.model_and_splits(model_name, preset.target, np.float64)

    def select_predictions(
        scored: DataFrame, prefix: str, *extra_cols: str
    ) -> DataFrame:
        logits, label = col("logits"), col("label")
        loss = cross_entropy(logits, label).alias(f"{prefix}_loss")
        return scored.select(
            "row_id", *extra_cols, top_class(logits).alias(f"{prefix}_pred"), loss
        )

    with staged_samples(splits.rows(TEST, VALID), data.images) as samples:
        test_scores, updated_model = score_in_training_mode(
            samples.split(TEST), samples.size(TEST), preset.batch_size, model
        )
        with broadcasting(data.spark, model) as stored_bc, broadcasting(
            data.spark, updated_model
        ) as updated_bc:
            stored_scores = score_images(samples.split(TEST, VALID), stored_bc)
            valid_scores = score_images(samples.split(VALID), updated_bc)
            updated_preds = select_predictions(test_scores, "moved").union(
                select_predictions(valid_scores, "moved")
            )
            joined = select_predictions(stored_scores, "stored", "split", "label").join(
                updated_preds, "row_id"
            )
            return materialize(joined.select(lit(model_name).alias("model_name"), "*"))


def training_mode_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how testing a batch-norm model in training mode changes its predictions.

    The ``stored_`` columns hold each sample's prediction and loss using the checkpoint's
    statistics. The ``moved_`` columns come from one training-mode pass for complete test batches,
    and from the running statistics updated by that pass for validation samples. Writes both
    accuracies per model and split to ``accuracies``.
    """
    data = Dataset(spark, data_dir)
    tasks = [
        partial(_measure_training_mode_effect, data, name)
        for name in (CARD_SMALL, RESNET_SMALL)
    ]
    predictions = reduce(DataFrame.union, run_in_parallel(spark, *tasks))

    def accuracy(prefix: str) -> Column:
        correct_count = count_if(col(f"{prefix}_pred") == col("label"))
        return percent(correct_count, F.count("*")).alias(f"{prefix}_accuracy_pct")

    by_split = predictions.groupBy("model_name", "split")
    accuracies = by_split.agg(
        F.count("*").alias("n"), accuracy("stored"), accuracy("moved")
    )
    JobOutputs(spark, output_dir, "training_mode_effect").write(
        "accuracies", accuracies
    )
    return predictions
