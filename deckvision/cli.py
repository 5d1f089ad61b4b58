"""Command-line interface to list and run jobs, train, evaluate, predict and import weights."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from deckvision import plans
from deckvision.networks.model import Model, TrainingState
from deckvision.plans.classifiers import predict_with_run, run_classifier_on_files
from deckvision.plans.dataset import RESNET_BACKBONE
from deckvision.plans.evaluation import validate_models
from deckvision.presets import PRESETS, full_size
from deckvision.runtime import resolve_hadoop_path
from deckvision.sources.checkpoints import CheckpointStore
from deckvision.sources.folders import find_files
from deckvision.sources.manifests import read_manifest
from deckvision.sources.outputs import Commits, write_table
from deckvision.training.runs import Run

TRAINING_OPTIONS = (
    "epochs workers sync_every warmup_batches momentum seed patience min_delta restore_best_weights"
).split()


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``deckvision.plans`` that take (spark, data_dir), by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public_in_module = (
                job.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_in_module and list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = job
    return jobs


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("deckvision")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    # Capturing the call site of every expression would slow down query planning in each epoch.
    return builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()


def _resolve_image_paths(
    spark: SparkSession, paths: Sequence[str] | None
) -> str | Sequence[str] | None:
    """Unwrap a single directory path, which selects the files under it; pass others through."""
    if paths and len(paths) == 1:
        filesystem, hadoop_path = resolve_hadoop_path(spark, paths[0])
        if filesystem.isDirectory(hadoop_path):
            return paths[0]
    return paths


def _list(_: argparse.Namespace) -> None:
    """List the jobs that run on a directory of tables."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run one job on a directory of tables."""
    spark = _get_spark_session()
    job = discover_jobs()[args.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, args.data, **{"output_dir": args.output} if writes_tables else {}
    )
    if args.output:
        result_table = Commits(spark, f"{args.output}/result")
        result_table.append(result_df)
        result_df = result_table.latest(result_df.schema)
    result_df.show(truncate=False)


def _train(args: argparse.Namespace) -> None:
    """Train, validate and predict from a CSV manifest and an image directory."""
    spark = _get_spark_session()
    preset = PRESETS[args.preset]
    options = {name: getattr(args, name) for name in TRAINING_OPTIONS}
    preset = replace(
        preset, **{name: value for name, value in options.items() if value is not None}
    )
    backbone = None
    if args.backbone:
        store = CheckpointStore(spark, args.backbone)
        backbone = store.weights(store.header(args.backbone_name))
    run_classifier_on_files(
        spark,
        full_size(preset) if args.full_size else preset,
        args.manifest,
        args.pictures,
        args.output,
        _resolve_image_paths(spark, args.photos),
        backbone,
        args.sample_store,
    )
    run = Run(spark, args.output, preset.name)
    run.history().orderBy("epoch").show(preset.epochs)
    run.report("class_report").orderBy("class_id").show(preset.target.classes)
    run.report("averages").show()
    if args.photos:
        run.report("photo_predictions").show(truncate=False)


def _evaluate(args: argparse.Namespace) -> None:
    """Validate saved models on a CSV manifest and an image directory, without training."""
    spark = _get_spark_session()
    manifest = read_manifest(spark, args.manifest)
    files = find_files(spark, args.pictures)
    store = CheckpointStore(spark, args.run)
    validate_models(store, manifest, files, args.output, args.model).show(
        truncate=False
    )


def _predict(args: argparse.Namespace) -> None:
    """Classify photos using the best epoch of a completed run."""
    spark = _get_spark_session()
    predictions = predict_with_run(
        Run(spark, args.run, args.preset), _resolve_image_paths(spark, args.photos)
    )
    (write_table(predictions, args.output) if args.output else predictions).show(
        truncate=False
    )


def _import_weights(args: argparse.Namespace) -> None:
    """Import an .npz file with state dict keys as a full-size checkpoint."""
    preset = full_size(PRESETS[args.preset])
    with np.load(args.file) as arrays:
        tensors = {
            name: arrays[name]
            for name in arrays
            if not name.endswith("num_batches_tracked")
        }
    state = TrainingState.start(Model.of(preset.network, preset.preprocessing, tensors))
    CheckpointStore(_get_spark_session(), args.output).save_checkpoint(
        args.name, state, epoch=0
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("deckvision", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_command("list", _list)

    add_argument = add_command("run", _run)
    add_argument("job", choices=discover_jobs(), metavar="JOB")
    add_argument("--data", required=True, help="folder of the input tables")
    add_argument("--output", help="folder for the result and the job's other tables")

    add_argument = add_command("train", _train)
    add_argument("preset", choices=PRESETS)
    add_argument("--manifest", required=True, help="CSV file, or a folder of them")
    add_argument(
        "--pictures", required=True, help="folder that the manifest's paths start from"
    )
    add_argument(
        "--output",
        required=True,
        help="the run's folder; use it again to go on after a stop",
    )
    add_argument(
        "--photos", nargs="+", help="a folder of unlabelled photos, or photo files"
    )
    add_argument(
        "--full-size",
        action="store_true",
        help="256-pixel inputs and full-width layers",
    )
    add_argument(
        "--backbone", help="checkpoint store with pretrained weights to start from"
    )
    add_argument("--backbone-name", default=RESNET_BACKBONE)
    add_argument(
        "--sample-store", help="folder that keeps decoded pictures from run to run"
    )
    add_argument("--epochs", type=int)
    add_argument("--workers", type=int, help="1 trains strictly batch after batch")
    add_argument("--sync-every", type=int, help="updates per worker between two merges")
    add_argument(
        "--warmup-batches", type=int, help="batches trained for each worker that joins"
    )
    add_argument(
        "--momentum",
        type=float,
        help="of the merged model; 0 only averages the workers",
    )
    add_argument("--seed", type=int)
    add_argument(
        "--patience", type=int, help="epochs without a better test loss before stopping"
    )
    add_argument(
        "--min-delta", type=float, help="the least gain in test loss that counts"
    )
    add_argument("--restore-best-weights", action=argparse.BooleanOptionalAction)

    add_argument = add_command("evaluate", _evaluate)
    add_argument(
        "--run", required=True, help="a run's folder, or any other checkpoint store"
    )
    add_argument("--model", help="the model to validate; by default all in the store")
    add_argument("--manifest", required=True, help="CSV file, or a folder of them")
    add_argument(
        "--pictures", required=True, help="folder that the manifest's paths start from"
    )
    add_argument("--output", help="new folder for each model's reports")

    add_argument = add_command("predict", _predict)
    add_argument("preset", choices=PRESETS)
    add_argument("--run", required=True, help="the folder that 'train' wrote to")
    add_argument(
        "--photos", required=True, nargs="+", help="a folder of photos, or photo files"
    )
    add_argument("--output", help="new table for the predictions")

    add_argument = add_command("import-weights", _import_weights)
    add_argument("preset", choices=PRESETS)
    add_argument("file")
    add_argument("--output", required=True, help="checkpoint store to save to")
    add_argument("--name", default=RESNET_BACKBONE)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
