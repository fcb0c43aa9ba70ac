"""Train a model, score reports with it, or run any other job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rainmorrow.jobs import JOBS
from rainmorrow.model.forecaster import Forecaster
from rainmorrow.model.store import NEXT_VERSION, ModelStore
from rainmorrow.network.learning import FULL_SCHEDULE, Schedule
from rainmorrow.operators.neighbours import APPROXIMATE, EXACT
from rainmorrow.plans.history.storage import import_history
from rainmorrow.plans.inputs import SavedModel
from rainmorrow.plans.scoring.requests import score_file
from rainmorrow.plans.scoring.uploads import score_uploads
from rainmorrow.plans.training.whole_model import train_model
from rainmorrow.schema import UPLOAD_TYPES
from rainmorrow.session import build_session
from rainmorrow.sources.tables import read_table, create_small_df, write_table
from rainmorrow.sources.uploads import read_upload_folder


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainmorrow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    train_parser = subparsers.add_parser("train", help="train a model and save it")
    train_parser.add_argument(
        "history", help="labelled reports: a Parquet table or headered CSV"
    )
    train_parser.add_argument("model", help="folder to save the model in")
    station_group = train_parser.add_mutually_exclusive_group()
    station_group.add_argument(
        "--stations", nargs="+", help="stations to train on (default: all)"
    )
    station_group.add_argument(
        "--station-table", help="Parquet table whose station column lists them"
    )
    train_parser.add_argument("--version", default=NEXT_VERSION)
    train_parser.add_argument(
        "--progress", help="folder of states from which a stopped run goes on"
    )
    _add_schedule_options(train_parser, FULL_SCHEDULE)
    _add_search_option(train_parser)
    train_parser.set_defaults(command=_train)

    score_parser = subparsers.add_parser(
        "score", help="forecast a table or CSV file of reports"
    )
    score_parser.add_argument("source", help="reports: a Parquet table or headered CSV")
    score_parser.set_defaults(command=_score)

    uploads_parser = subparsers.add_parser(
        "score-uploads", help="forecast CSV files with differing headers"
    )
    uploads_parser.add_argument(
        "source", help="a folder of CSV files, or a table ending in .parquet"
    )
    uploads_parser.set_defaults(command=_score_uploads)

    import_parser = subparsers.add_parser(
        "import", help="load CSV histories into one Parquet table"
    )
    import_parser.add_argument(
        "output", help="table to write; earlier output is replaced"
    )
    import_parser.add_argument(
        "--source",
        nargs=2,
        action="append",
        required=True,
        metavar=("PATH", "DATE_FORMAT"),
    )
    import_parser.set_defaults(command=_import)

    for csv_input_parser in (train_parser, score_parser):
        csv_input_parser.add_argument(
            "--single-line",
            dest="multiline",
            action="store_false",
            help="no CSV cell holds a line break, so a large file can be split among tasks",
        )
        csv_input_parser.add_argument(
            "--date-format", help="Spark pattern of CSV dates, as MM/dd/yyyy"
        )
    for forecast_parser in (score_parser, uploads_parser):
        forecast_parser.add_argument(
            "output", help="folder to write to; earlier output is replaced"
        )
        _add_model_options(forecast_parser, required=True)

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        _add_job_options(
            job_subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add CLI options for the common parameters that appear in the job's signature."""
    parameters = inspect.signature(job).parameters
    parser.add_argument("data", help="folder of Parquet tables")
    parser.add_argument(
        "--result", help="write the result here as Parquet, and do not show it"
    )
    if "output" in parameters:
        parser.add_argument("--output", help="folder for what the job stores")
    if "saved" in parameters:
        _add_model_options(parser, required=False)
    if "schedule" in parameters:
        _add_schedule_options(parser, parameters["schedule"].default)
    if "search" in parameters:
        _add_search_option(parser)
    parser.set_defaults(command=_run, job=job)


def _add_model_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument("--model", required=required, help="folder of saved models")
    parser.add_argument(
        "--version", help="model version (default: that folder's latest)"
    )


def _add_schedule_options(parser: argparse.ArgumentParser, default: Schedule) -> None:
    parser.add_argument("--epochs", type=int, default=default.epochs)
    parser.add_argument("--seed", type=int, default=default.seed)
    parser.add_argument("--rows-per-shard", type=int, default=default.rows_per_shard)


def _schedule(options: argparse.Namespace) -> Schedule:
    return Schedule(
        options.epochs, seed=options.seed, rows_per_shard=options.rows_per_shard
    )


def _add_search_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--approximate",
        dest="search",
        action="store_const",
        const=APPROXIMATE,
        default=EXACT,
        help="use near neighbours instead of the nearest, for a very large rarer class",
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    stations_df = None
    if options.stations:
        station_rows = [{"station": name} for name in options.stations]
        stations_df = create_small_df(spark, station_rows, "station string")
    elif options.station_table:
        stations_df = read_table(spark, options.station_table, {"station": "string"})
    summary_df = train_model(
        spark,
        options.history,
        options.model,
        stations_df,
        version=options.version,
        schedule=_schedule(options),
        search=options.search,
        multiline=options.multiline,
        progress=options.progress,
        date_format=options.date_format,
    )
    summary_df.show(vertical=True)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    import_history(spark, options.source, options.output)


def _load_model(spark: SparkSession, options: argparse.Namespace) -> Forecaster:
    return ModelStore(spark, options.model).forecaster(_resolve_version(spark, options))


def _resolve_version(spark: SparkSession, options: argparse.Namespace) -> str:
    return options.version or ModelStore(spark, options.model).latest_version()


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    model = _load_model(spark, options)
    score_file(
        spark,
        options.source,
        options.output,
        model,
        options.multiline,
        options.date_format,
    )


def _score_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.source.rstrip("/").endswith(".parquet"):
        uploads_df = read_table(spark, options.source, UPLOAD_TYPES)
    else:
        uploads_df = read_upload_folder(spark, options.source)
    score_uploads(uploads_df, options.output, _load_model(spark, options))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        name: getattr(options, name) for name in ("output", "search") if name in options
    }
    if "epochs" in options:
        job_kwargs["schedule"] = _schedule(options)
    if "model" in options and (options.model or options.version):
        job_kwargs["saved"] = SavedModel(
            _resolve_version(spark, options), options.model
        )
    result_df = options.job(spark, options.data, **job_kwargs)
    if options.result:
        write_table(result_df, options.result)
    else:
        result_df.show()
