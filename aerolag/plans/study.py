"""The end-to-end pipeline from CSV files to predictions, row counts per stage, and experiment comparison."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from aerolag.operators.metrics import LABEL, PREDICTION, compute_error_metrics
from aerolag.operators.splitting import FOLD
from aerolag.plans.blend_experiment import (
    BlendSettings,
    complete_split,
    run_blend_experiment,
    train_blend,
)
from aerolag.plans.charts import aircraft_series, scatter_counts
from aerolag.plans.composite_experiment import CompositeSettings, train_composite
from aerolag.plans.flights import EXCLUDED_COLUMNS, normalize_flights
from aerolag.plans.ingestion import Dialect
from aerolag.plans.preparation import (
    HUB_SAMPLE,
    Scope,
    build_features,
    features_path,
    build_prepared_table,
    run_csv_preparation,
)
from aerolag.plans.weather import DailyWeather
from aerolag.runtime import (
    run_concurrently,
    create_local_dataframe,
    map_concurrently,
    materialize,
    scratch_path,
)
from aerolag.sources import filesystem
from aerolag.sources.csv_files import write_csv
from aerolag.sources.output import write_text_file
from aerolag.sources.tables import FLIGHT_LINES, FLIGHTS, WEATHER, WEATHER_LINES

log = logging.getLogger(__name__)

_COMPARISON_METRICS = ("label_variance", "mse", "rmse", "mae", "r2")


def run_study(
    spark: SparkSession,
    flights_path: str,
    weather_path: str,
    output: str,
    settings: BlendSettings = BlendSettings(),
    scope: Scope | None = None,
    dialect: Dialect = Dialect(),
    resume: bool = False,
) -> DataFrame:
    """Run preparation and training on raw CSV input and return the holdout predictions.

    Writes the outputs of ``run_csv_preparation`` and ``run_blend_experiment``, and the chart data
    ``aircraft_series`` and ``actual_vs_predicted``. With ``resume``, preparation is skipped if an
    earlier run completed it with the same input paths, scope and dialect.
    """
    scope = scope or Scope(seed=settings.seed)
    marker_path = f"{output}/prepared_from.txt"
    run_signature = f"{flights_path}\n{weather_path}\n{scope}\n{dialect}\n"
    if (
        resume
        and filesystem.exists(spark, marker_path)
        and filesystem.read_text(spark, marker_path) == run_signature
    ):
        log.info("Going on from the prepared table in %s", output)
    else:
        write_text_file(spark, marker_path, "")
        run_csv_preparation(spark, flights_path, weather_path, output, scope, dialect)
        write_text_file(spark, marker_path, run_signature)
    predictions = run_blend_experiment(
        spark, features_path(output), output, settings
    ).answers
    run_concurrently(
        spark,
        lambda: write_csv(aircraft_series(predictions), f"{output}/aircraft_series"),
        lambda: write_csv(scatter_counts(predictions), f"{output}/actual_vs_predicted"),
    )
    return predictions


def delay_study_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study on the raw CSV input in ``data_dir`` and return the holdout predictions. See ``run_study``."""
    output = output or scratch_path(spark, "study")
    return run_study(
        spark, FLIGHT_LINES.path_in(data_dir), WEATHER_LINES.path_in(data_dir), output
    )


def preparation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct flights at each stage, from the raw flights to the training and holdout sets."""
    flights = FLIGHTS.load(spark, data_dir)
    weather = WEATHER.load(spark, data_dir)
    sampled, n_sampled = HUB_SAMPLE.draw(flights.drop(*EXCLUDED_COLUMNS))
    daily_weather = DailyWeather.of(weather)
    arrival_joined_df = daily_weather.at_arrival(normalize_flights(sampled))
    departure_joined_df = daily_weather.at_departure(arrival_joined_df)

    def count_early_stages() -> list[tuple]:
        """Count rows only. IDs are unique and the weather joins drop none, so no distinct-count shuffle is needed."""
        stages = [flights, arrival_joined_df, departure_joined_df]
        n_read, n_arrival_joined, n_departure_joined = map_concurrently(
            spark, lambda df: df.count(), stages
        )
        return [
            ("read", n_read, n_read),
            ("sampled", n_sampled, n_sampled),
            ("arrival_weather", n_arrival_joined, n_sampled),
            ("departure_weather", n_departure_joined, n_sampled),
        ]

    def count_late_stages() -> list[tuple]:
        hub_features = materialize(
            build_features(sampled, weather, Scope(fraction=1))[0], "features"
        )
        split = complete_split(hub_features)
        return _count_rows_by_stage(
            hub=hub_features,
            complete=split.rows,
            train=split.train,
            holdout=split.holdout,
        )

    early_counts, late_counts = run_concurrently(
        spark, count_early_stages, count_late_stages
    )
    rows = [
        (stage_no, *stage)
        for stage_no, stage in enumerate(early_counts + late_counts, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "stage_no int, stage string, n_rows long, n_flights long"
    )


def _count_rows_by_stage(**stages: DataFrame) -> list[tuple[str, int, int]]:
    id_dfs = (
        df.selectExpr(f"{index} AS stage", "row_id")
        for index, df in enumerate(stages.values())
    )
    count_rows = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("stage")
        .agg(count("*"), count_distinct("row_id"))
        .collect()
    )
    counts = {stage: (n_rows, n_flights) for stage, n_rows, n_flights in count_rows}
    return [(name, *counts.get(index, (0, 0))) for index, name in enumerate(stages)]


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error metrics of the blend, the composite model and a training-mean baseline on the same split."""
    split = complete_split(
        materialize(build_prepared_table(spark, data_dir), "features")
    )

    def run_blend() -> DataFrame:
        return train_blend(split, BlendSettings())[0].model.predict(split.holdout)

    def run_composite() -> DataFrame:
        return train_composite(
            split.train.drop(FOLD), CompositeSettings(stacks_only=True)
        )[0].predict(split.holdout)

    def run_mean_baseline() -> DataFrame:
        return split.holdout.withColumn(
            PREDICTION, split.train.agg(avg(LABEL)).scalar()
        )

    experiments = {
        "blend": run_blend,
        "composite": run_composite,
        "mean": run_mean_baseline,
    }

    def evaluate(name: str) -> tuple:
        return (
            name,
            split.n_train,
            split.n_holdout,
            *compute_error_metrics(experiments[name](), _COMPARISON_METRICS).first(),
        )

    schema = f"experiment string, n_train long, n_holdout long, {', '.join(f'{name} double' for name in _COMPARISON_METRICS)}"
    return create_local_dataframe(
        spark, map_concurrently(spark, evaluate, experiments), schema
    )
