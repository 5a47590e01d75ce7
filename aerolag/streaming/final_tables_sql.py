"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from aerolag.plans.evaluation_sql import LABELED_PREDICTIONS
from aerolag.plans.flights_sql import NORMALIZED_FLIGHTS
from aerolag.plans.ingestion_sql import VALIDATED_FLIGHT_LINES

FILE_INGESTION_STATS = f"""
SELECT l.file_name, count(*) AS n_lines, count(*) - count(j.line_id) AS n_skipped, count(reason) AS n_rejected,
       count(j.line_id) - count(reason) AS n_accepted,
       min(flightdate) FILTER (reason IS NULL) AS first_date, max(flightdate) FILTER (reason IS NULL) AS last_date
FROM flight_lines l LEFT JOIN ({VALIDATED_FLIGHT_LINES}) j ON j.line_id = l.line_id
GROUP BY l.file_name
"""

DAILY_DEPARTURES = f"""
SELECT flightdate, dep_airport, count(*) AS n_flights, count(tail_number) AS daily_departure_count
FROM ({NORMALIZED_FLIGHTS})
WHERE flightdate IS NOT NULL AND dep_airport IS NOT NULL
GROUP BY ALL
"""

LATEST_AIRCRAFT_FLIGHTS = f"""
SELECT tail_number, count(*) OVER (PARTITION BY tail_number) AS n_flights, row_id AS last_row_id,
       flightdate AS last_date, arr_airport AS last_airport,
       CAST(count(*) OVER (PARTITION BY tail_number, flightdate) AS INT) AS last_flight_order,
       coalesce(arr_delay, 0) AS next_delay_lastaircraft
FROM ({NORMALIZED_FLIGHTS})
WHERE tail_number IS NOT NULL AND flightdate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tail_number ORDER BY flightdate DESC, deptime_order DESC NULLS FIRST, row_id DESC) = 1
"""

DAILY_ERRORS = f"""
SELECT model_name, flightdate, count(*) FILTER (usable) AS n_used, count(*) FILTER (NOT usable) AS n_skipped,
       avg(error * error) FILTER (usable) AS mse, avg(abs(error)) FILTER (usable) AS mae
FROM ({LABELED_PREDICTIONS})
WHERE split_name = 'holdout' AND flightdate IS NOT NULL
GROUP BY ALL
"""
