"""DuckDB SQL for cleaning and imputation."""

from aerolag.plans.flights_sql import (
    CLIPPED_DELAY,
    FLIGHT_NUMERIC_COLUMNS,
    NORMALIZED_FLIGHTS,
    expand_template,
)
from aerolag.plans.splits_sql import ORDERED_SPLIT
from aerolag.plans.weather import ROUTE_WEATHER_MEASURES
from aerolag.plans.weather_sql import FLIGHTS_WITH_WEATHER

CLEANED_FLIGHTS = f"""
SELECT row_id, flightdate, airline, tail_number, dep_airport, deptime_label, arr_airport,
       {CLIPPED_DELAY} AS arr_delay, flight_duration, distance_type,
       CASE WHEN delay_lastaircraft < 0 THEN 0 ELSE delay_lastaircraft END AS delay_lastaircraft,
       manufacturer, aircraft_model, aircraft_age
FROM ({NORMALIZED_FLIGHTS})
"""

COMPLETE_FLIGHTS = f"SELECT * FROM ({CLEANED_FLIGHTS}) WHERE COLUMNS(*) IS NOT NULL"

CALENDAR_FEATURES = f"""
SELECT row_id, flightdate, CAST(isodow(flightdate) - 1 AS INT) AS day_of_week,
       CAST(month(flightdate) AS INT) AS flight_month, deptime_order
FROM ({NORMALIZED_FLIGHTS})
"""

MEDIAN_IMPUTED_FLIGHTS = f"""
SELECT row_id, {expand_template("coalesce(@, median(CAST(@ AS DOUBLE)) OVER ()) AS @", FLIGHT_NUMERIC_COLUMNS)},
       {expand_template("CAST(f.@ IS NULL AND count(f.@) OVER () > 0 AS INT)", FLIGHT_NUMERIC_COLUMNS, " + ")} AS n_filled
FROM ({NORMALIZED_FLIGHTS}) f
"""

_TRAIN_MEDIAN_TEMPLATE = (
    "coalesce(@, median(CAST(@ AS DOUBLE)) FILTER (split_name = 'train') OVER ()) AS @"
)

TRAIN_MEDIAN_IMPUTED_FLIGHTS = f"""
SELECT row_id, split_name, arr_delay, {expand_template(_TRAIN_MEDIAN_TEMPLATE, ["flight_duration", "delay_lastaircraft", "aircraft_age"])}
FROM ({NORMALIZED_FLIGHTS}) JOIN ({ORDERED_SPLIT}) USING (row_id)
"""

_MEDIAN_ROW_TEMPLATE = """
SELECT '@' AS column_name, count(@) AS n_values, count(*) - count(@) AS n_missing, median(@) AS median FROM enriched
"""

WEATHER_MEDIANS = f"""
WITH enriched AS ({FLIGHTS_WITH_WEATHER}) {expand_template(_MEDIAN_ROW_TEMPLATE, ROUTE_WEATHER_MEASURES, "UNION ALL")}
"""
