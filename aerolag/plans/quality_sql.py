"""DuckDB SQL for data quality checks and profiling of the raw inputs."""

from aerolag.plans.flights_sql import (
    CLIPPED_DELAY,
    FLIGHT_NUMERIC_COLUMNS,
    NORMALIZED_FLIGHTS,
    NORMALIZED_WEATHER,
    expand_template,
    try_parse_date,
)
from aerolag.sources.schemas import WEATHER_MEASURES

PEARSON = """
count(a + b) AS n_pairs,
CASE WHEN count(DISTINCT a) FILTER (b IS NOT NULL) > 1 AND count(DISTINCT b) FILTER (a IS NOT NULL) > 1
     THEN corr(a, b) END AS corr
"""

INVALID_DATES = f"""
SELECT source, date_text, count(*) AS n_rows
FROM (SELECT 'flights' AS source, flightdate AS date_text FROM flights
      UNION ALL SELECT 'weather', obs_date FROM weather)
WHERE date_text IS NOT NULL AND {try_parse_date("date_text")} IS NULL
GROUP BY ALL
"""

WEATHER_KEY_ISSUES = f"""
WITH f AS ({NORMALIZED_FLIGHTS}),
used AS (
    SELECT flightdate, airport, count(*) FILTER (departs) AS n_departures, count(*) FILTER (NOT departs) AS n_arrivals
    FROM (SELECT flightdate, dep_airport AS airport, true AS departs FROM f
          UNION ALL SELECT flightdate, arr_airport, false FROM f)
    WHERE flightdate IS NOT NULL
    GROUP BY ALL),
observed AS (
    SELECT obs_day, airport_id, count(*) AS n, count(DISTINCT [{expand_template("@", WEATHER_MEASURES)}]) AS versions
    FROM ({NORMALIZED_WEATHER})
    GROUP BY ALL)
SELECT flightdate, airport,
       CASE WHEN n IS NULL THEN 'absent' WHEN versions = 1 THEN 'repeated' ELSE 'conflicting' END AS problem,
       coalesce(n, 0) AS n_weather_rows, coalesce(versions, 0) AS n_versions, n_departures, n_arrivals
FROM used LEFT JOIN observed ON obs_day = flightdate AND airport_id IS NOT DISTINCT FROM airport
WHERE n IS DISTINCT FROM 1
"""

_PROFILE_ROW_TEMPLATE = """
SELECT '@' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (SELECT CAST(@ AS DOUBLE) AS v FROM profiled)
"""

FLIGHTS_PROFILE = f"WITH profiled AS ({NORMALIZED_FLIGHTS}) {expand_template(_PROFILE_ROW_TEMPLATE, FLIGHT_NUMERIC_COLUMNS, 'UNION ALL')}"

WEATHER_PROFILE = f"WITH profiled AS ({NORMALIZED_WEATHER}) {expand_template(_PROFILE_ROW_TEMPLATE, WEATHER_MEASURES, 'UNION ALL')}"

_MEASURE_PAIRS_TEMPLATE = "SELECT dep_airport, '@' AS measure, @ AS a, b FROM paired"

DELAY_WEATHER_CORRELATIONS = f"""
WITH paired AS (
    SELECT dep_airport, {CLIPPED_DELAY} AS b, w.*
    FROM ({NORMALIZED_FLIGHTS}) LEFT JOIN ({NORMALIZED_WEATHER}) w ON obs_day = flightdate AND airport_id = dep_airport
    WHERE dep_airport IS NOT NULL)
SELECT dep_airport, measure, {PEARSON}
FROM ({expand_template(_MEASURE_PAIRS_TEMPLATE, WEATHER_MEASURES, " UNION ALL ")})
GROUP BY dep_airport, measure
"""
