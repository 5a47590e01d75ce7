"""One-hot and target encoding jobs for categorical flight columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from aerolag.functions.categories import indicator_names
from aerolag.operators.metrics import LABEL
from aerolag.operators.one_hot import Vocabulary
from aerolag.operators.splitting import FOLD, assign_folds
from aerolag.operators.target_encoding import encode_out_of_fold
from aerolag.plans.flights import N_FOLDS, ONE_HOT_COLUMNS, SEED, clipped_delay
from aerolag.plans.ingestion import FLIGHT_FEED
from aerolag.runtime import map_concurrently, scratch_path, repartition_small_input
from aerolag.sources.output import store
from aerolag.sources.tables import FLIGHTS

# An aircraft needs about this many flights before its own mean outweighs the fleet-wide prior.
AIRCRAFT_SMOOTHING = 20.0


def _fit_vocabulary(flights: DataFrame, output: str | None) -> Vocabulary:
    output = output or scratch_path(flights.sparkSession, "encoding")
    return Vocabulary.fit(flights, ONE_HOT_COLUMNS, f"{output}/vocabulary")


def category_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the index and indicator column name of every airline, time of day and arrival airport.

    The vocabulary is saved to ``<output>/vocabulary`` and can be read with ``Vocabulary.load``.
    """
    return _fit_vocabulary(
        FLIGHTS.load(spark, data_dir), output
    ).table.withColumnRenamed("n_rows", "n_flights")


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write flights with one boolean column per category to ``<output>/encoded`` and return the sparse encoding."""
    output = output or scratch_path(spark, "encoding")
    flights = FLIGHTS.load(spark, data_dir)
    vocabulary = _fit_vocabulary(flights, output)
    store(vocabulary.widen(repartition_small_input(flights)), f"{output}/encoded")
    indicators = indicator_names(ONE_HOT_COLUMNS).alias("indicators")
    return vocabulary.with_positions(flights).select(
        "row_id", indicators, "positions", "width"
    )


def encode_new_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode incoming flights with the stored flights' vocabulary so their features match a trained model."""
    vocabulary = _fit_vocabulary(FLIGHTS.load(spark, data_dir), output)
    encoded = vocabulary.with_positions(FLIGHT_FEED.accepted(spark, data_dir))
    return encoded.select("row_id", "positions", "n_unseen", "width")


def compare_vocabularies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the stored and incoming flights' vocabularies to show shared, new and missing indicator columns."""
    output = output or scratch_path(spark, "encoding")
    inputs = {
        "old": FLIGHTS.load(spark, data_dir),
        "new": FLIGHT_FEED.accepted(spark, data_dir),
    }

    def fit_categories(side: str) -> DataFrame:
        table = _fit_vocabulary(inputs[side], f"{output}/{side}").table
        return table.selectExpr(
            "column_name",
            "category",
            f"n_rows AS n_{side}",
            f"safe_name AS {side}_name",
        )

    old_df, new_df = map_concurrently(spark, fit_categories, inputs)
    joined = old_df.join(new_df, ["column_name", "category"], "full").fillna(
        0, ["n_old", "n_new"]
    )
    return joined.select(
        "column_name", "category", "n_old", "n_new", "old_name", "new_name"
    )


def target_encode_aircraft(
    spark: SparkSession,
    data_dir: str,
    smoothing: float = AIRCRAFT_SMOOTHING,
    seed: int = SEED,
) -> DataFrame:
    """Target-encode each labelled flight's aircraft as its smoothed mean delay over the other nine folds."""
    flights = FLIGHTS.load(spark, data_dir).select(
        "row_id", "tail_number", clipped_delay().alias(LABEL)
    )
    with_folds = assign_folds(flights.filter(isnotnull(LABEL)), N_FOLDS, seed)
    encoded = encode_out_of_fold(with_folds, "tail_number", LABEL, N_FOLDS, smoothing)
    result = encoded.withColumn("smoothing", lit(float(smoothing)))
    return result.select(
        "row_id", "tail_number", LABEL, FOLD, "n_seen", "smoothing", "encoded"
    )
