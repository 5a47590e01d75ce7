"""Constants and flight transformations shared by the delay prediction jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from aerolag.functions.categories import ordinal_code
from aerolag.functions.dates import strict_date
from aerolag.functions.numbers import clip, floor_at_zero, round_half_even
from aerolag.operators.columns import nan_to_null
from aerolag.sources.tables import FLIGHTS

TARGET = "arr_delay"
MAX_DELAY_MINUTES = 60
HUB_AIRPORTS = ("ATL",)

SEED = 42
SAMPLE_FRACTION = 0.4
HOLDOUT_FRACTION = 0.3
ORDERED_TRAIN_FRACTION = 0.8
N_FOLDS = 10

# Departure time labels in chronological order.
PARTS_OF_DAY = ("Night", "Morning", "Afternoon", "Evening")

# Flights have no departure timestamp, so row_id breaks ties within a part of the day.
TIME_ORDER = ("flightdate", "deptime_order", "row_id")

ONE_HOT_COLUMNS = ("airline", "deptime_label", "arr_airport")

# Columns excluded from model features: delay breakdowns that leak the target, and descriptive metadata.
EXCLUDED_COLUMNS = (
    "dep_delay",
    "dep_delay_tag",
    "dep_delay_type",
    "arr_delay_type",
    "delay_carrier",
    "delay_weather",
    "delay_nas",
    "delay_security",
    "dep_cityname",
    "arr_cityname",
    "state",
    "airport",
    "city",
    "latitude",
    "longitude",
)


def normalize_flights(flights: DataFrame) -> DataFrame:
    """Parse ``flightdate`` as a date, and replace NaN values and invalid dates with null."""
    if not isinstance(flights.schema["flightdate"].dataType, DateType):
        flights = flights.withColumn("flightdate", strict_date("flightdate"))
    return nan_to_null(flights)


def with_part_of_day(flights: DataFrame) -> DataFrame:
    """Add ``deptime_order``: 0 for Night to 3 for Evening, null for any other label."""
    return flights.withColumn(
        "deptime_order", ordinal_code("deptime_label", PARTS_OF_DAY)
    )


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize the flights in ``data_dir``, adding ``deptime_order`` for sorting by ``TIME_ORDER``."""
    return with_part_of_day(normalize_flights(FLIGHTS.load(spark, data_dir)))


def clipped_delay() -> Column:
    """Return the training label: the arrival delay clipped to between 0 and 60 minutes."""
    return clip(col(TARGET), 0, MAX_DELAY_MINUTES)


def reported_delay(prediction_column: str = "prediction") -> Column:
    """Return the prediction as reported: floored at zero and rounded to one decimal place."""
    return round_half_even(floor_at_zero(col(prediction_column)))
