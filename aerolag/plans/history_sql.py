"""DuckDB SQL for aircraft history and daily traffic."""

from aerolag.plans.flights_sql import (
    CLIPPED_DELAY,
    NORMALIZED_FLIGHTS,
    TIME_ORDER,
    expand_template,
)
from aerolag.plans.weather_sql import with_weather
from aerolag.sources.schemas import WEATHER_MEASURES


def with_previous_delay(flights_query: str, order_by: str = TIME_ORDER) -> str:
    return f"""
    SELECT * REPLACE (
        CASE WHEN tail_number IS NULL THEN 0
             ELSE coalesce(lag(arr_delay) OVER (PARTITION BY tail_number ORDER BY {order_by}), 0)
        END AS delay_lastaircraft)
    FROM ({flights_query})
    """


def with_day_features(flights_query: str, order_by: str = TIME_ORDER) -> str:
    return f"""
    SELECT *,
           CASE WHEN tail_number IS NOT NULL AND flightdate IS NOT NULL
                THEN CAST(1 + count(*) OVER earlier AS INT) END AS flight_order,
           CASE WHEN tail_number IS NOT NULL AND flightdate IS NOT NULL
                THEN coalesce(sum(delay_lastaircraft) OVER earlier, 0) ELSE 0 END AS previousflights_delay
    FROM ({flights_query})
    WINDOW earlier AS (
        PARTITION BY tail_number, flightdate ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """


DAILY_DEPARTURE_COUNT_EXPR = """
CASE WHEN flightdate IS NOT NULL AND dep_airport IS NOT NULL
     THEN count(tail_number) OVER (PARTITION BY flightdate, dep_airport) END
"""

PREVIOUS_AIRCRAFT_DELAY = f"""
SELECT row_id, tail_number, flightdate, delay_lastaircraft FROM ({with_previous_delay(NORMALIZED_FLIGHTS)})
"""

AIRCRAFT_DAY_FEATURES = f"""
SELECT row_id, tail_number, flightdate, flight_order, previousflights_delay
FROM ({with_day_features(with_previous_delay(NORMALIZED_FLIGHTS))})
"""

DAILY_DEPARTURE_COUNT = f"""
SELECT row_id, flightdate, dep_airport, {DAILY_DEPARTURE_COUNT_EXPR} AS daily_departure_count FROM ({NORMALIZED_FLIGHTS})
"""

HUB_DEPARTURE_CONTEXT = f"""
SELECT row_id, flightdate, tail_number, arr_airport, {CLIPPED_DELAY} AS arr_delay, delay_lastaircraft,
       {expand_template("@", WEATHER_MEASURES)}, {expand_template("@_dep", WEATHER_MEASURES)}
FROM ({with_weather(with_previous_delay(NORMALIZED_FLIGHTS))})
WHERE dep_airport = 'ATL'
"""
