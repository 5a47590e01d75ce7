"""Command-line interface: ``python -m aerolag <command> --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolag import plans, streaming
from aerolag.errors import JobError
from aerolag.functions.dates import ISO_ONLY
from aerolag.models.model import Model
from aerolag.models.selection import SEARCH_MINUTES
from aerolag.plans.blend_experiment import BlendSettings, run_blend_experiment
from aerolag.plans.composite_experiment import (
    CompositeSettings,
    run_composite_experiment,
)
from aerolag.plans.dates import DateFormats
from aerolag.plans.deployment import answer_delivery
from aerolag.plans.flights import HUB_AIRPORTS, N_FOLDS, SAMPLE_FRACTION, SEED, TARGET
from aerolag.plans.ingestion import FLIGHT_FEED, Dialect
from aerolag.plans.merging import history_table, upsert_delivery
from aerolag.plans.preparation import (
    Scope,
    StoredFit,
    run_csv_preparation,
    run_preparation,
)
from aerolag.plans.study import run_study
from aerolag.plans.training import score_flights, score_table
from aerolag.runtime import build_session
from aerolag.sources.output import store
from aerolag.streaming.runner import Pace

log = logging.getLogger("aerolag")

Arguments = argparse.Namespace
_FOLLOW_HEADER_HELP = (
    "take the CSV files' columns from their header instead of the declared layout"
)
_DATE_FORMATS_HELP = (
    "the formats in which this input writes its days, such as yyyy-MM-dd M/d/yyyy"
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if (
                    has_job_params
                    and signature.return_annotation == "DataFrame"
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _scope_from_args(args: Arguments) -> Scope:
    return Scope(
        args.fraction, None if args.all_airports else tuple(args.airports), args.seed
    )


def _date_formats_from_args(args: Arguments) -> DateFormats:
    return DateFormats(
        tuple(args.flight_dates), tuple(getattr(args, "weather_dates", ISO_ONLY))
    )


def _dialect_from_args(args: Arguments) -> Dialect:
    return Dialect(args.follow_header, _date_formats_from_args(args))


def _fit(spark: SparkSession, args: Arguments) -> StoredFit | None:
    return StoredFit.load(spark, args.like) if args.like else None


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Build the model-ready table from flight and weather Parquet tables."""
    options = (
        _scope_from_args(args),
        args.strict_dates,
        _date_formats_from_args(args),
        _fit(spark, args),
    )
    run_preparation(spark, args.flights, args.weather, args.output, *options)


def _prepare_csv(spark: SparkSession, args: Arguments) -> None:
    """Build the model-ready table from flight and weather CSV files."""
    run_csv_preparation(
        spark,
        args.flights,
        args.weather,
        args.output,
        _scope_from_args(args),
        _dialect_from_args(args),
        _fit(spark, args),
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Blend cross-validated regressors on a prepared table and score a random holdout."""
    settings = BlendSettings(args.target, args.seed, args.folds, args.minutes)
    run_blend_experiment(spark, args.prepared, args.output, settings)


def _compose(spark: SparkSession, args: Arguments) -> None:
    """Search for a composite model on a prepared table and score the most recent fifth as a holdout."""
    settings = CompositeSettings(
        args.target, args.seed, args.folds, args.minutes, args.max_rounds, args.tune
    )
    run_composite_experiment(spark, args.prepared, args.output, settings)


def _study(spark: SparkSession, args: Arguments) -> None:
    """Run the end-to-end pipeline on CSV files: prepare, train, and write predictions and chart data."""
    settings = BlendSettings(TARGET, args.seed, args.folds, args.minutes)
    run_study(
        spark,
        args.flights,
        args.weather,
        args.output,
        settings,
        _scope_from_args(args),
        _dialect_from_args(args),
        args.resume,
    )


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Score a prepared table with a model saved by train, compose or study."""
    score_table(spark, args.model, args.prepared, args.output)


def _answer(spark: SparkSession, args: Arguments) -> None:
    """Prepare and score new CSV files with the medians, vocabulary and model of a saved study."""
    answer_delivery(
        spark,
        args.study,
        args.flights,
        args.weather,
        args.output,
        _dialect_from_args(args),
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a CSV batch of flights with a saved timetable model."""
    model = Model.load(spark, args.model)
    score_flights(
        FLIGHT_FEED.ingest(spark, args.flights, args.output, _dialect_from_args(args)),
        model,
        args.output,
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a uniquely named CSV batch of flights into the aircraft history table."""
    flights_df = FLIGHT_FEED.ingest(
        spark, args.flights, f"{args.output}/{args.name}", _dialect_from_args(args)
    )
    upsert_delivery(history_table(spark, args.output), flights_df, args.name)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run one of the jobs below on a data directory and write its result to <output>/result."""
    job = discover_jobs()[args.job]
    available_kwargs = {"output": args.output, "pace": Pace(args.every)}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    store(job(spark, args.data_dir, **job_kwargs), f"{args.output}/result").show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aerolag", description="Flight delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    prepare = add_command("prepare", _prepare, "flights", "weather", "output")
    prepare_csv = add_command(
        "prepare-csv", _prepare_csv, "flights", "weather", "output"
    )
    train = add_command("train", _train, "prepared", "output")
    compose = add_command("compose", _compose, "prepared", "output")
    study = add_command("study", _study, "flights", "weather", "output")
    add_command("predict", _predict, "model", "prepared", "output")
    answer = add_command("answer", _answer, "study", "flights", "weather", "output")
    score = add_command("score", _score, "model", "flights", "output")
    merge = add_command("merge", _merge, "name", "flights", "output")

    for subparser in (prepare, prepare_csv, train, compose, study):
        subparser.add_argument("--seed", type=int, default=SEED)
    for subparser in (prepare, prepare_csv, study):
        subparser.add_argument(
            "--fraction",
            type=float,
            default=SAMPLE_FRACTION,
            help="share of the flights to sample",
        )
        subparser.add_argument(
            "--airports",
            nargs="+",
            default=HUB_AIRPORTS,
            help="departure airports to keep",
        )
        subparser.add_argument(
            "--all-airports",
            action="store_true",
            help="keep the departures of every airport",
        )
    for subparser in (prepare_csv, study, answer, score, merge):
        subparser.add_argument(
            "--follow-header", action="store_true", help=_FOLLOW_HEADER_HELP
        )
    for subparser in (prepare, prepare_csv, study, answer, score, merge):
        subparser.add_argument(
            "--flight-dates",
            nargs="+",
            default=ISO_ONLY,
            metavar="FORMAT",
            help=_DATE_FORMATS_HELP,
        )
    for subparser in (prepare, prepare_csv, study, answer):
        subparser.add_argument(
            "--weather-dates",
            nargs="+",
            default=ISO_ONLY,
            metavar="FORMAT",
            help=_DATE_FORMATS_HELP,
        )
    for subparser in (prepare, prepare_csv):
        subparser.add_argument(
            "--like",
            metavar="OUTPUT",
            help="use the medians and vocabulary of an earlier preparation",
        )
    for subparser in (train, compose, study):
        subparser.add_argument(
            "--minutes",
            type=float,
            default=SEARCH_MINUTES,
            help="time budget of the model search",
        )
        subparser.add_argument(
            "--folds",
            type=int,
            default=CompositeSettings.n_folds if subparser is compose else N_FOLDS,
        )
    for subparser in (train, compose):
        subparser.add_argument(
            "--target",
            default=TARGET,
            help="column to predict; CSV names are read in lower case",
        )
    prepare.add_argument(
        "--strict-dates", action="store_true", help="stop at any invalid date"
    )
    compose.add_argument(
        "--max-rounds",
        type=int,
        default=CompositeSettings.evolution_rounds,
        help="most rounds of varying the layouts",
    )
    compose.add_argument(
        "--tune",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="tune the best layout",
    )
    study.add_argument(
        "--resume",
        action="store_true",
        help="reuse the prepared table of a stopped run",
    )

    jobs = discover_jobs()
    run = add_command("run", _run)
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
