import math
import pickle
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, size, spark_partition_id

from deckvision.imaging.resize import Preprocessing
from deckvision.networks.model import TrainingState
from deckvision.operators import weights
from deckvision.operators.weights import CheckpointError, ModelTooLarge
from deckvision.plans import checkpoints, evaluation, scoring
from deckvision.sources.checkpoints import CheckpointStore
from deckvision.sources.stored_models import StoredModel
from tests.support import brute_force
from tests.support.pictures import TINY_PRESET, make_random_model
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    copy_tables,
    to_records,
    read_rows,
)


def make_tiny_state(fill_value: float) -> TrainingState:
    model = make_random_model(
        "strided",
        Preprocessing(24, True, antialias=False),
        TINY_PRESET.widths,
        np.float32,
    )
    model.values[0] = fill_value
    return TrainingState(model, model.values * 2, model.values**2, step=7)


@pytest.fixture
def stop_before_the_header(monkeypatch):
    """Return a callable that makes the next header table write fail, simulating a killed job."""
    original_write = DataFrameWriter.parquet

    def failing_write(self, path, *args, **kwargs):
        if "/checkpoints.parquet/" in path:
            monkeypatch.setattr(DataFrameWriter, "parquet", original_write)
            raise InterruptedError
        return original_write(self, path, *args, **kwargs)

    return lambda: monkeypatch.setattr(DataFrameWriter, "parquet", failing_write)


def test_training_state_round_trips_exactly(spark, out, monkeypatch):
    monkeypatch.setattr(weights, "CHUNK_VALUES", 100)
    monkeypatch.setattr(weights, "CHUNKS_PER_TASK", 16)
    store = CheckpointStore(spark, out)
    state = make_tiny_state(0.1)
    checkpoint_id = store.save_checkpoint(
        "a/b=1", state, epoch=3, accuracy_pct=50.0, best_before_pct=25.0
    )
    header = store.header("a/b=1")
    metadata = (
        header.checkpoint_id,
        header.epoch,
        header.accuracy_pct,
        header.best_acc,
    )
    assert metadata == (checkpoint_id, 3, 50, 25)
    loaded = store.state(header)
    assert (loaded.model.shapes, loaded.step) == (state.model.shapes, 7)
    assert loaded.model.preprocessing == state.model.preprocessing
    assert np.array_equal(
        [loaded.model.values, loaded.m, loaded.v],
        [state.model.values, state.m, state.v],
    )


def test_checkpoints_are_isolated_by_model_and_epoch(
    spark, out, stop_before_the_header
):
    store = CheckpointStore(spark, out)
    saves = [("a", 0, 60.0), ("a", 1, 60.0), ("b", 0, 90.0)]
    for fill_value, (name, epoch, accuracy) in enumerate(saves):
        store.save_checkpoint(name, make_tiny_state(fill_value), epoch, accuracy)
    stop_before_the_header()
    with pytest.raises(InterruptedError):
        store.save_checkpoint("a", make_tiny_state(3), 2, 99.0)

    def load_first_value(*args):
        return store.load_checkpoint(*args).values[0]

    assert [load_first_value("a"), load_first_value("a", 1), load_first_value("b")] == [
        0,
        1,
        2,
    ]
    assert store.latest_header("a").epoch == 1
    with pytest.raises(CheckpointError, match="model 'a' has no checkpoint of epoch 2"):
        store.load_checkpoint("a", 2)
    store.save_checkpoint("a", make_tiny_state(4), 2, 99.0)
    assert load_first_value("a") == 4


def test_model_too_large_to_broadcast_is_not_collected(spark, tiny_data, monkeypatch):
    monkeypatch.setattr(weights, "MAX_MODEL_VALUES", 1000)
    store = CheckpointStore(spark, tiny_data)
    with pytest.raises(
        ModelTooLarge, match="model 'rank_full': .* too many to broadcast"
    ):
        store.fetch([store.header("rank_full")])
    model = store.load_checkpoint("rank_full")
    assert isinstance(model, StoredModel) and model.size > 10**6
    assert len(pickle.dumps(model)) < 2000


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (scoring.score_resnet, "path class_id"),
        (scoring.backbone_features, "path"),
        (scoring.feature_maps_valid_split, "row_id layer_no"),
        (scoring.photo_normalization_effect, "path"),
        (evaluation.evaluate_stored_runs, "model_name"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_when_executors_load_large_model(
    spark, tiny_data, monkeypatch, job, key
):
    expected = to_records(job(spark, tiny_data))
    monkeypatch.setattr(weights, "MAX_MODEL_VALUES", 1000)
    assert expected
    assert_same_rows(job(spark, tiny_data), expected, key)


def test_stored_model_reads_only_its_own_checkpoint(spark, tmp_path):
    store = CheckpointStore(spark, str(tmp_path / "runs 100%"))
    states = [make_tiny_state(fill_value) for fill_value in range(2)]
    for epoch, state in enumerate(states):
        store.save_checkpoint("_a/b=1", state, epoch)
    for epoch, state in enumerate(states):
        stored_model = store.stored_model(store.header("_a/b=1", epoch))
        assert np.array_equal(
            stored_model.vectors("value", "v"), [state.model.values, state.v]
        )
        assert not stored_model.vectors("no such slot")[0].any()


def test_resuming_training_requires_optimizer_moments(spark, tiny_data):
    store = CheckpointStore(spark, tiny_data)
    with pytest.raises(CheckpointError, match="lacks a fitting optimizer moment"):
        store.state(store.header("rank_full"))
    with pytest.raises(CheckpointError, match="lacks a fitting optimizer moment"):
        store.spec(store.header("rank_full"), with_moments=True)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_resnet,
        scoring.backbone_features,
        scoring.predict_photos_rank,
        evaluation.evaluate_card_model,
    ],
)
def test_jobs_raise_on_missing_model(spark, empty_data, job):
    with pytest.raises(CheckpointError, match=r"model '\w+' has no checkpoint"):
        job(spark, empty_data)


@pytest.mark.parametrize(
    ("is_lost", "message"),
    [
        (lambda chunk: chunk["chunk_no"] == 1, "do not make a whole tensor"),
        (
            lambda chunk: chunk["param"] == "linear.bias",
            "do not fit the network: linear.bias is missing",
        ),
        (lambda chunk: True, "do not fit the network"),
    ],
    ids=["chunk", "tensor", "all"],
)
@pytest.mark.parametrize("limit", [2**27, -1], ids=["fetched", "left stored"])
def test_jobs_raise_on_incomplete_tensors(
    spark, tiny_data, tmp_path, monkeypatch, is_lost, message, limit
):
    monkeypatch.setattr(weights, "MAX_MODEL_VALUES", limit)
    data_dir = copy_tables(tiny_data, tmp_path, "checkpoints", "card_images")
    best_id = brute_force.get_best_header(tiny_data, "rank_small")["checkpoint_id"]
    chunks = [
        c
        for c in read_rows(tiny_data, "checkpoint_tensors")
        if c["checkpoint_id"] == best_id
    ]
    append_rows(
        data_dir,
        "checkpoint_tensors",
        [chunk for chunk in chunks if not is_lost(chunk)],
    )
    with pytest.raises(
        CheckpointError,
        match=f"checkpoint {best_id} of model 'rank_small': .*{message}",
    ):
        scoring.score_strided_cnn(spark, data_dir)


def test_publish_is_idempotent_after_interruption(
    spark, odd_data, out, stop_before_the_header
):
    stop_before_the_header()
    with pytest.raises(InterruptedError):
        checkpoints.publish_checkpoints(spark, odd_data, out)
    store = CheckpointStore(spark, out)
    assert store.headers().isEmpty()
    first, second = (
        to_records(checkpoints.publish_checkpoints(spark, odd_data, out)) for _ in "12"
    )
    assert_same_rows(first, second, "checkpoint_id")

    published_ids = {
        row["checkpoint_id"] for row in first if row["status"] == "published"
    }
    expected = [
        c
        for c in read_rows(odd_data, "checkpoint_tensors")
        if c["checkpoint_id"] in published_ids
    ]
    stored_df = store.tensors_of(store.headers(), carry=[]).drop("save_id")
    assert_same_rows(stored_df, expected, "checkpoint_id param slot chunk_no")
    assert list(
        Path(out).glob("checkpoint_tensors.parquet/*/model_name=007/epoch=0/*.parquet")
    )
    quarantine_df = (
        spark.read.parquet(f"{out}/quarantine")
        .select("checkpoint_id", "status")
        .distinct()
    )
    assert dict(quarantine_df.collect()) == {
        6: "incomplete",
        7: "incomplete",
        8: "incomplete",
        99: "no_header",
    }


def test_loads_checkpoint_by_model_name_and_epoch(spark, odd_data):
    rows = checkpoints.load_best_checkpoints(spark, odd_data, "a", epoch=3).collect()
    shapes = sorted((row.checkpoint_id, row.param, row.shape) for row in rows)
    assert shapes == [(0, "b", "1"), (0, "w", "2x3")]
    with pytest.raises(CheckpointError, match="model 'nobody' has no checkpoint"):
        checkpoints.load_best_checkpoints(spark, odd_data, "nobody")


def test_initial_weights_are_uniform_within_bounds(spark, tiny_data):
    stats_by_param = {
        (row.model_name, row.param): row
        for row in checkpoints.init_weights(spark, tiny_data).collect()
    }
    for name in ("rank_full", "rank_small", "card_small"):
        stored_weights = brute_force.load_best_network(tiny_data, name).weights
        for param, tensor in stored_weights.items():
            row, weight = (
                stats_by_param.pop((name, param)),
                stored_weights[f"{param.rpartition('.')[0]}.weight"],
            )
            assert row.n_values == tensor.size
            if weight.ndim == 1:
                assert row[3:] == (
                    None,
                    *[float(param.endswith(("weight", "var")))] * 4,
                )
                continue
            bound = 1 / math.sqrt(weight[0].size)
            error = 1 / math.sqrt(tensor.size)
            assert (
                -bound
                <= row.min_value
                < row.max_value
                <= bound
                == pytest.approx(row.bound)
            )
            assert abs(row.mean_value) <= 4 * bound * error
            assert abs(row.mean_square - bound**2 / 3) <= 2 * bound**2 * error
    assert not stats_by_param


def test_initial_weights_depend_on_seed_not_chunk_size(spark, monkeypatch):
    def sample_weights(seed: int) -> list[float]:
        chunks_df = weights.init_weights(
            weights.shapes_table(spark, {"a.weight": (50, 400)}), seed
        )
        return [
            value
            for row in chunks_df.orderBy("chunk_no").collect()
            for value in row.vals
        ]

    first = sample_weights(1)
    second = sample_weights(2)
    monkeypatch.setattr(weights, "CHUNK_VALUES", 777)
    assert sample_weights(1) == first
    assert abs(np.corrcoef([first, second, np.roll(first, 1)]) - np.eye(3)).max() < 0.03


def test_largest_dense_layer_is_initialized_in_parallel(spark):
    chunks_df = weights.init_weights(
        weights.shapes_table(spark, {"lin1.weight": (512, 65_536)}), seed=0
    )
    partition_stats_df = chunks_df.groupBy(spark_partition_id()).agg(
        F.sum(size("vals")), F.max(array_max("vals"))
    )
    _, sizes, max_values = zip(*partition_stats_df.collect())
    assert (
        sum(sizes) == 512 * 65_536
        and len(sizes) == spark.sparkContext.defaultParallelism
    )
    assert 0.999 / 256 < max(max_values) <= 1 / 256


def test_replacing_head_preserves_backbone_weights(spark, tiny_data, out):
    stored_weights = brute_force.load_best_network(tiny_data, "resnet_backbone").weights
    n_features = stored_weights["fc.weight"].shape[1]
    stats_by_param = {
        row.param: row
        for row in checkpoints.replace_resnet_head(spark, tiny_data, out).collect()
    }
    model = weights.assemble_model(
        spark.read.parquet(f"{out}/weights"), "resnet", Preprocessing(32)
    )
    assert stats_by_param.keys() == stored_weights.keys() and model.classes == 13
    assert (stats_by_param["fc.weight"].shape, stats_by_param["fc.bias"].shape) == (
        f"13x{n_features}",
        "13",
    )
    for param, row in stats_by_param.items():
        if param.startswith("fc."):
            assert row.is_new and row.kept_abs_sum is None
            error = abs(row.new_abs_mean * math.sqrt(n_features) - 0.5)
            assert error <= 1.5 / math.sqrt(row.n_values)
        else:
            assert row[3:] == (
                False,
                pytest.approx(abs(stored_weights[param]).sum()),
                None,
            )
            assert np.array_equal(model.weights[param], stored_weights[param])
