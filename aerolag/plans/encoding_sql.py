"""DuckDB SQL for the one-hot and target encodings."""

from aerolag.plans.flights import ONE_HOT_COLUMNS
from aerolag.plans.flights_sql import CLIPPED_DELAY, NORMALIZED_FLIGHTS, expand_template
from aerolag.plans.ingestion_sql import ACCEPTED_FLIGHTS

INDICATORS = f"""[name FOR name IN [{expand_template("'@_' || @", ONE_HOT_COLUMNS)}] IF name IS NOT NULL]"""

_CATEGORY_COUNTS_TEMPLATE = "SELECT '@' AS column_name, @ AS category, count(*) AS n_flights FROM flights WHERE @ IS NOT NULL GROUP BY @"

VOCABULARY = f"""
SELECT *, column_name || '_' ||
          if(regexp_full_match(category, '[A-Z0-9]{{1,3}}|[A-Z][a-z]{{3,14}}'), category,
             trim(left(regexp_replace(category, '[^A-Za-z0-9]+', '_', 'g'), 32), '_')
             || '_' || left(md5(column_name || '=' || category), 16)) AS safe_name
FROM (SELECT column_name, category,
             CAST(row_number() OVER (ORDER BY list_position({list(ONE_HOT_COLUMNS)}, column_name), category) - 1
                  AS INT) AS position,
             n_flights
      FROM ({expand_template(_CATEGORY_COUNTS_TEMPLATE, ONE_HOT_COLUMNS, " UNION ALL ")}))
"""

_VOCABULARY_JOINS = expand_template(
    "LEFT JOIN vocabulary v_@ ON v_@.column_name = '@' AND v_@.category = f.@",
    ONE_HOT_COLUMNS,
    " ",
)
_POSITIONS = f"[place FOR place IN [{expand_template('v_@.position', ONE_HOT_COLUMNS)}] IF place IS NOT NULL]"
_VOCABULARY_SIZE = "(SELECT CAST(count(*) AS INT) FROM vocabulary)"

ONE_HOT_FLIGHTS = f"""
WITH vocabulary AS ({VOCABULARY})
SELECT row_id, {INDICATORS} AS indicators, {_POSITIONS} AS positions, {_VOCABULARY_SIZE} AS width
FROM flights f {_VOCABULARY_JOINS}
"""

ONE_HOT_DELIVERY = f"""
WITH vocabulary AS ({VOCABULARY})
SELECT row_id, {_POSITIONS} AS positions, CAST(len({INDICATORS}) - len({_POSITIONS}) AS INT) AS n_unseen,
       {_VOCABULARY_SIZE} AS width
FROM ({ACCEPTED_FLIGHTS}) f {_VOCABULARY_JOINS}
"""

TARGET_ENCODED_AIRCRAFT = f"""
WITH folded AS (
    SELECT row_id, tail_number, {CLIPPED_DELAY} AS label,
           CAST(ntile(10) OVER (ORDER BY md5('fold:42:' || row_id)) - 1 AS INT) AS fold
    FROM ({NORMALIZED_FLIGHTS})
    WHERE arr_delay IS NOT NULL),
informed AS (
    SELECT *, count(tail_number) OVER same_aircraft AS n_seen,
           coalesce(sum(label) FILTER (tail_number IS NOT NULL) OVER same_aircraft, 0) AS seen_total,
           avg(label) OVER other_folds AS prior
    FROM folded
    WINDOW other_folds AS (ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
           same_aircraft AS (PARTITION BY tail_number ORDER BY fold
                             RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP))
SELECT row_id, tail_number, label, fold, n_seen, CAST(20 AS DOUBLE) AS smoothing,
       (seen_total + 20 * prior) / (n_seen + 20) AS encoded
FROM informed
"""
