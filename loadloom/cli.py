"""The command line. Every command ends with status 0, or with 1 if its job refused or failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loadloom.domain import EPOCHS, HORIZON, SEED
from loadloom.errors import LoadloomError, NotEnoughDataError
from loadloom.forecasting.arima import Arima
from loadloom.forecasting.linear import Linear
from loadloom.forecasting.lstm import Lstm
from loadloom.operators.cleaning import Roles
from loadloom.operators.series import pack_series
from loadloom.plans import (
    classification,
    evaluation,
    features,
    forecasting,
    ingest,
    inputs,
    profiling,
    samples,
    segmentation,
    series,
    synthesis,
    training,
)
from loadloom.session import build_session, materialize
from loadloom.sources import csv_files
from loadloom.sources.tables import read_landing_stream, read_table
from loadloom.sources.workspace import Workspace
from loadloom.streaming.consumption import DailyEnergy, Occupancy
from loadloom.streaming.corrections import CurrentFeatures, CurrentReadings
from loadloom.streaming.intake import ExportCleaner, UploadIntake
from loadloom.streaming.monitoring import ForecastMonitor, ResidenceScorer

log = logging.getLogger("loadloom")

_AREAS = (
    ingest,
    features,
    profiling,
    series,
    samples,
    segmentation,
    classification,
    forecasting,
    evaluation,
    synthesis,
)

# Each continuous job, and the fixed table that it needs beside its stream.
_STREAMS = {
    "clean_export": (ExportCleaner, None),
    "upload_intake": (UploadIntake, None),
    "daily_energy": (DailyEnergy, None),
    "occupancy": (Occupancy, None),
    "current_readings": (CurrentReadings, None),
    "current_features": (CurrentFeatures, None),
    "score_residences": (ResidenceScorer, "scorecards"),
    "forecast_errors": (ForecastMonitor, "issued_forecasts"),
}

# The settings that ready-made jobs may take, with their types.
_SETTING_TYPES = {
    "horizon": int,
    "test_share": float,
    "seed": int,
    "epochs": int,
    "batch_size": int,
    "n_days": int,
    "n_clusters": int,
    "method": str,
    "store_dir": str,
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made jobs over a data folder, by name."""
    return {
        name: member
        for area in _AREAS
        for name, member in vars(area).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    }


def _run(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder and store its result."""
    job = get_jobs()[args.job]
    accepted = inspect.signature(job).parameters
    settings = {
        name: value
        for name in _SETTING_TYPES
        if (value := getattr(args, name)) is not None
    }
    if refused := sorted(settings.keys() - accepted.keys()):
        offered = [name for name in _SETTING_TYPES if name in accepted]
        raise LoadloomError(
            f"{args.job} does not take {refused}; its settings are {offered}"
        )
    if "output_dir" in accepted:
        settings["output_dir"] = workspace.root
    workspace.write_table(
        f"results/{args.job}", job(workspace.spark, args.data, **settings)
    )


def _load(workspace: Workspace, args: argparse.Namespace) -> None:
    """Strictly load a folder of CSV files with differing headers."""
    roles = Roles(args.time_col, args.power_col, args.id_col)
    _report_file_names(workspace, args.input)
    ingest.load_upload_folder(args.input, workspace, roles)


def _label(workspace: Workspace, args: argparse.Namespace) -> None:
    """Label the customers of CSV export files as secondary or primary residences."""
    segmentation.label_export(
        _read_export(workspace, args), workspace, n_components=args.components
    )


def _segment(workspace: Workspace, args: argparse.Namespace) -> None:
    """Segment the customers of CSV export files by their use of power."""
    segmentation.segment_export(
        _read_export(workspace, args), workspace, n_clusters=args.clusters
    )


def _synthesize(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write synthetic readings that imitate CSV export files."""
    lines = _read_export(workspace, args)
    if args.model == "autoencoder":
        settings = {"n_days": args.homes, "epochs": args.epochs, "seed": args.seed}
        synthesis.synthesize_vae_from_lines(lines, workspace, **settings)
    else:
        synthesis.synthesize_calibrated_from_lines(lines, workspace, n_homes=args.homes)


def _assign(workspace: Workspace, args: argparse.Namespace) -> None:
    """Place the homes of a CSV feature table in saved segments."""
    homes = csv_files.read_feature_csv(workspace.spark, args.input, args.id_col)
    workspace.publish(
        "assignments", segmentation.apply_saved_segments(homes, args.model)
    )


def _predict(workspace: Workspace, args: argparse.Namespace) -> None:
    """Forecast the meters of a data folder from a store of fitted models."""
    history = materialize(
        pack_series(
            inputs.read_meter_series(workspace.spark, args.input), "customer_id"
        )
    )
    forecasting.forecast_stored(
        args.store, history, workspace, names=args.models, horizon=args.steps
    )


def _forecast(workspace: Workspace, args: argparse.Namespace) -> None:
    """Forecast the consumption column of every CSV file in a folder."""
    forecasters = {
        "arima": Arima(),
        "linear": Linear(),
        "lstm": Lstm(epochs=args.epochs),
    }
    _report_file_names(workspace, args.input)
    files = csv_files.read_upload_folder(workspace.spark, args.input)
    forecasting.forecast_uploads(files, workspace, forecasters[args.model], args.steps)


def _train(workspace: Workspace, args: argparse.Namespace) -> None:
    """Train all classifiers on a labelled CSV table, and all forecasters on `load_series`."""
    labelled = csv_files.read_feature_csv(
        workspace.spark, args.input, args.id_col, args.label_col
    )
    loads = inputs.load_series(workspace.spark, args.data)
    models = training.train_models(
        labelled, loads, workspace, id_col=args.id_col, label_col=args.label_col
    )
    if models.filter("trained").isEmpty():
        raise NotEnoughDataError(
            "no model could be trained; the training report says why"
        )


def _score(workspace: Workspace, args: argparse.Namespace) -> None:
    """Label the homes of a CSV feature table with a saved classifier."""
    homes = csv_files.read_feature_csv(workspace.spark, args.input, args.id_col)
    verdicts = classification.apply_saved_classifier(
        homes, args.id_col, args.model, workspace
    )
    workspace.publish("verdicts", verdicts)


def _stream(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run a continuous job on the Parquet files that land in a folder."""
    kind, fixed_table = _STREAMS[args.job]
    if fixed_table and not args.data:
        raise LoadloomError(
            f"{args.job} needs --data, the folder that holds {fixed_table}"
        )
    fixed = [read_table(workspace.spark, args.data, fixed_table)] if fixed_table else []
    job = kind(workspace, *fixed)
    arrivals = read_landing_stream(
        workspace.spark, args.input, job.table, files_per_batch=args.files_per_batch
    )
    job.start(arrivals, every=args.every).awaitTermination()


def _read_export(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    return csv_files.read_export(workspace.spark, args.input, sep=args.separator)


def _report_file_names(workspace: Workspace, folder: str) -> None:
    files = csv_files.list_uploads(workspace.spark, folder)
    workspace.report_table("file_names", files.select("file_id", "file_name"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadloom", description="Smart-meter analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name the ready-made jobs.")

    def command(
        action: Callable, *, job_names: Sequence[str] = (), reads_files: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        options.set_defaults(action=action)
        if job_names:
            options.add_argument("job", choices=job_names, metavar="job")
        if reads_files:
            options.add_argument("input", help="file or folder to read")
        options.add_argument(
            "--output", required=True, help="folder for tables, models and reports"
        )
        return options

    def export_command(action: Callable) -> argparse.ArgumentParser:
        options = command(action)
        options.add_argument("--separator", default=",")
        return options

    run = command(_run, job_names=list(get_jobs()), reads_files=False)
    run.add_argument("--data", required=True)
    for name, kind in _SETTING_TYPES.items():
        run.add_argument(f"--{name.replace('_', '-')}", type=kind)

    export_command(_label).add_argument(
        "--components", type=int, choices=(2, 3), default=2
    )
    export_command(_segment).add_argument("--clusters", type=int, default=3)

    synthesize = export_command(_synthesize)
    synthesize.add_argument(
        "--model", choices=("calibrated", "autoencoder"), default="calibrated"
    )
    synthesize.add_argument("--homes", type=int)
    synthesize.add_argument(
        "--epochs", type=int, default=EPOCHS, help="of the autoencoder"
    )
    synthesize.add_argument("--seed", type=int, default=SEED, help="of the autoencoder")

    assign = command(_assign)
    assign.add_argument("--model", required=True, help="a segmenter's JSON file")
    assign.add_argument("--id-col", default="customer_id")

    predict = command(_predict)
    predict.add_argument("--store", required=True, help="folder of stored forecasters")
    predict.add_argument(
        "--models", nargs="+", default=(), help="names; by default all"
    )
    predict.add_argument("--steps", type=int, default=HORIZON)

    load = command(_load)
    for role in ("--time-col", "--power-col", "--id-col"):
        load.add_argument(role, help="header to use instead of the usual names")

    forecast = command(_forecast)
    forecast.add_argument(
        "--model", choices=("arima", "linear", "lstm"), default="arima"
    )
    forecast.add_argument("--steps", type=int, default=HORIZON)
    forecast.add_argument("--epochs", type=int, default=EPOCHS, help="of the LSTM")

    train = command(_train)
    train.add_argument("--data", required=True, help="folder that holds load_series")
    train.add_argument("--id-col", default=samples.ID)
    train.add_argument("--label-col", default=samples.LABEL)

    score = command(_score)
    score.add_argument("--model", required=True, help="a classifier's JSON file")
    score.add_argument("--id-col", default=samples.ID)

    stream = command(_stream, job_names=list(_STREAMS))
    stream.add_argument("--data", help="folder that holds the job's fixed table")
    stream.add_argument("--every", help="keep running, with a batch at this interval")
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.action(Workspace.open(spark, args.output), args)
    except (LoadloomError, PySparkException, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
