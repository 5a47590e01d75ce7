"""DuckDB SQL for the prepared table and its reports."""

from aerolag.plans.encoding_sql import INDICATORS
from aerolag.plans.flights_sql import (
    CLIPPED_DELAY,
    PART_OF_DAY,
    NORMALIZED_FLIGHTS,
    NORMALIZED_WEATHER,
    TIME_ORDER,
    expand_template,
)
from aerolag.plans.history_sql import (
    DAILY_DEPARTURE_COUNT_EXPR,
    with_day_features,
    with_previous_delay,
)
from aerolag.plans.ingestion_sql import ACCEPTED_FLIGHTS, ACCEPTED_WEATHER
from aerolag.plans.quality_sql import PEARSON
from aerolag.plans.splits_sql import IS_SAMPLED
from aerolag.plans.weather import ROUTE_WEATHER_MEASURES
from aerolag.plans.weather_sql import WEATHER_COLUMNS, with_weather

_BASE_COLUMNS = (
    "flightdate",
    "tail_number",
    "dep_airport",
    "arr_delay",
    "flight_duration",
    "distance_type",
    "delay_lastaircraft",
    "manufacturer",
    "aircraft_model",
    "aircraft_age",
    "deptime_order",
    *WEATHER_COLUMNS,
    "flight_order",
    "previousflights_delay",
)
_DERIVED_COLUMNS = ("daily_departure_count", "day_of_week", "flight_month", "tempdiff")
_IMPUTED_COLUMNS = (
    "arr_delay",
    "flight_duration",
    "aircraft_age",
    *ROUTE_WEATHER_MEASURES,
)


def _build_features_sql(
    flights_sql: str,
    weather_sql: str,
    sample_predicate: str = "true",
    airport_predicate: str = "true",
) -> str:
    sampled_sql = f"SELECT * FROM (SELECT *, {sample_predicate} AS is_drawn FROM ({flights_sql})) WHERE is_drawn"
    clipped_sql = f"SELECT * REPLACE ({CLIPPED_DELAY} AS arr_delay) FROM ({with_previous_delay(sampled_sql)})"
    impute_exprs = expand_template(
        "coalesce(@, median(CAST(@ AS DOUBLE)) OVER ()) AS @", _IMPUTED_COLUMNS
    )
    filtered_sql = f"SELECT * FROM (SELECT * REPLACE ({impute_exprs}) FROM ({with_weather(clipped_sql, weather_sql)})) WHERE {airport_predicate}"
    return f"""
    SELECT row_id, {expand_template("@", _BASE_COLUMNS)}, {DAILY_DEPARTURE_COUNT_EXPR} AS daily_departure_count,
           CAST(isodow(flightdate) - 1 AS INT) AS day_of_week, CAST(month(flightdate) AS INT) AS flight_month,
           tmax - tmin AS tempdiff, {INDICATORS} AS indicators
    FROM ({with_day_features(filtered_sql, TIME_ORDER + ", " + expand_template("@ NULLS LAST", WEATHER_COLUMNS))})
    """


PREPARED_NETWORK = _build_features_sql(NORMALIZED_FLIGHTS, NORMALIZED_WEATHER)

PREPARED_HUB_SAMPLE = _build_features_sql(
    NORMALIZED_FLIGHTS, NORMALIZED_WEATHER, IS_SAMPLED, "dep_airport = 'ATL'"
)

PREPARED_DELIVERY = _build_features_sql(
    f"SELECT *, {PART_OF_DAY} AS deptime_order FROM ({ACCEPTED_FLIGHTS})",
    f"SELECT * REPLACE (CAST(obs_date AS VARCHAR) AS obs_date), w.obs_date AS obs_day FROM ({ACCEPTED_WEATHER}) w",
    IS_SAMPLED,
    "dep_airport = 'ATL'",
)

FIRST_PREPARED_ROWS = f"SELECT * FROM ({PREPARED_HUB_SAMPLE}) ORDER BY {TIME_ORDER}, flight_order NULLS LAST LIMIT 5"

_CORRELATION_COLUMNS = (
    "arr_delay",
    "flight_duration",
    "delay_lastaircraft",
    "aircraft_age",
    "deptime_order",
    "tmin",
    "tmax",
    "prcp",
)
_UNPIVOT_TEMPLATE = "SELECT line, '@' AS name, CAST(@ AS DOUBLE) AS value FROM prepared"

FEATURE_CORRELATIONS = f"""
WITH prepared AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM ({PREPARED_HUB_SAMPLE})),
cells AS ({expand_template(_UNPIVOT_TEMPLATE, _CORRELATION_COLUMNS, " UNION ALL ")})
SELECT col_a, col_b, {PEARSON}
FROM cells x(line, col_a, a) JOIN cells y(line, col_b, b) USING (line)
GROUP BY col_a, col_b
"""

_MISSING_COUNTS_TEMPLATE = """
SELECT '@' AS column_name, count(*) AS n_rows, count(*) - count(@) AS n_missing,
       count(*) FILTER (@ IS NULL AND gaps = 1) AS n_only_missing
FROM prepared
"""

MISSING_VALUES = f"""
WITH prepared AS (
    SELECT *, {expand_template("CAST(@ IS NULL AS INT)", _BASE_COLUMNS + _DERIVED_COLUMNS, " + ")} AS gaps FROM ({PREPARED_NETWORK}))
{expand_template(_MISSING_COUNTS_TEMPLATE, _BASE_COLUMNS + _DERIVED_COLUMNS, "UNION ALL")}
"""
