"""DuckDB SQL for sampling and train/holdout splits."""

from aerolag.plans.flights_sql import NORMALIZED_FLIGHTS, TIME_ORDER

IS_SAMPLED = "row_number() OVER (ORDER BY md5('sample:42:' || row_id)) <= round(0.4 * count(*) OVER ())"

EXACT_SAMPLE = f"SELECT row_id, dep_airport, {IS_SAMPLED} AS sampled FROM flights"

SHUFFLED_SPLIT = """
WITH named AS (
    SELECT row_id, md5('split:42:' || row_id) AS draw,
           CASE WHEN row_number() OVER (ORDER BY draw) <= ceil(0.3 * count(*) OVER ())
                THEN 'holdout' ELSE 'train' END AS split_name
    FROM flights)
SELECT row_id, split_name,
       CASE WHEN split_name = 'train'
            THEN CAST(ntile(10) OVER (PARTITION BY split_name ORDER BY draw) - 1 AS INT) END AS fold
FROM named
"""

ORDERED_SPLIT = f"""
SELECT row_id, flightdate, row_number() OVER in_time AS position,
       CASE WHEN row_number() OVER in_time <= floor(0.8 * count(*) OVER ())
            THEN 'train' ELSE 'holdout' END AS split_name
FROM ({NORMALIZED_FLIGHTS})
WINDOW in_time AS (ORDER BY {TIME_ORDER})
"""
