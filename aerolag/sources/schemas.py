"""The declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _struct(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FLIGHT_FIELDS = {
    "airline": _TEXT,
    "tail_number": _TEXT,
    "dep_airport": _TEXT,
    "dep_cityname": _TEXT,
    "deptime_label": _TEXT,
    "dep_delay": _DOUBLE,
    "dep_delay_tag": _INT,
    "dep_delay_type": _TEXT,
    "arr_airport": _TEXT,
    "arr_cityname": _TEXT,
    "arr_delay": _DOUBLE,
    "arr_delay_type": _TEXT,
    "flight_duration": _INT,
    "distance_type": _TEXT,
    "delay_carrier": _DOUBLE,
    "delay_weather": _DOUBLE,
    "delay_nas": _DOUBLE,
    "delay_security": _DOUBLE,
    "delay_lastaircraft": _DOUBLE,
    "manufacturer": _TEXT,
    "aircraft_model": _TEXT,
    "aircraft_age": _INT,
}

WEATHER_MEASURES = ("tmin", "tmax", "prcp", "snow", "wspd", "pres")
_WEATHER_FIELDS = {"airport_id": _TEXT} | dict.fromkeys(WEATHER_MEASURES, _DOUBLE)

# Stored tables keep dates as raw strings, which may be invalid.
FLIGHTS = _struct({"row_id": _LONG, "flightdate": _TEXT} | _FLIGHT_FIELDS)
WEATHER = _struct({"obs_date": _TEXT} | _WEATHER_FIELDS)
LINES = _struct({"line_id": _LONG, "file_name": _TEXT, "line_text": _TEXT})
MODEL_SCORES = _struct(
    {"row_id": _LONG, "model_name": _TEXT, "split_name": _TEXT, "prediction": _DOUBLE}
)

# Schemas of the source CSV records, with fields in file order.
FLIGHT_RECORD = _struct({"flightdate": _DATE} | _FLIGHT_FIELDS)
WEATHER_RECORD = _struct({"obs_date": _DATE} | _WEATHER_FIELDS)
