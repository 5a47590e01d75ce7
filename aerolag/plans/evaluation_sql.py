"""DuckDB SQL for the checks, metrics and reports on stored predictions."""

from aerolag.plans.flights_sql import CLIPPED_DELAY, NORMALIZED_FLIGHTS, expand_template
from aerolag.plans.history_sql import with_day_features

_MAX_DOUBLE = "1.7976931348623157e308"
_R2 = """
CASE WHEN min(label) = max(label) THEN CAST(max(abs(error)) = 0 AS DOUBLE)
     ELSE 1 - avg(error * error) / var_pop(label) END
"""
_RMSLE = "sqrt(avg((ln(1 + label) - ln(1 + greatest(prediction, 0))) ** 2))"

LABELED_PREDICTIONS = f"""
SELECT *, {CLIPPED_DELAY} AS label, prediction - label AS error,
       coalesce(label IS NOT NULL AND isfinite(prediction), false) AS usable
FROM model_scores LEFT JOIN ({with_day_features(NORMALIZED_FLIGHTS)}) USING (row_id)
"""

ATTACHED_PREDICTIONS = f"""
SELECT row_id, model_name, split_name, flightdate, tail_number, label,
       CASE WHEN isinf(p.prediction) THEN 'infinite' WHEN isfinite(p.prediction) THEN 'ok' ELSE 'missing' END AS status,
       CASE WHEN isfinite(p.prediction) THEN p.prediction END AS prediction,
       CASE WHEN p.prediction > 0 AND NOT isnan(p.prediction)
            THEN least(p.prediction, {_MAX_DOUBLE}) ELSE 0 END AS safe_prediction
FROM ({LABELED_PREDICTIONS}) p
"""

MISSING_PREDICTIONS = f"""
SELECT model_name, split_name, count(*) AS n_rows, count(*) - count(label) AS n_missing_label,
       count(*) FILTER (status = 'missing') AS n_missing_prediction,
       count(*) FILTER (status = 'infinite') AS n_infinite,
       bool_or(label IS NULL OR status = 'missing') AS has_missing
FROM ({ATTACHED_PREDICTIONS})
GROUP BY ALL
"""

_ERRORS_BY_SPLIT = f"""
WITH pairs AS ({LABELED_PREDICTIONS})
SELECT *
FROM (SELECT model_name, split_name, count(*) FILTER (usable) AS n_used, count(*) FILTER (NOT usable) AS n_skipped
      FROM pairs GROUP BY ALL)
LEFT JOIN (SELECT model_name, split_name, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse,
                  avg(abs(error)) AS mae, {_R2} AS r2, {_RMSLE} AS rmsle
           FROM pairs WHERE usable GROUP BY model_name, split_name) USING (model_name, split_name)
"""

REGRESSION_METRICS = f"SELECT * EXCLUDE (rmsle) FROM ({_ERRORS_BY_SPLIT})"

MODEL_EVALUATION = f"""
WITH errors AS ({_ERRORS_BY_SPLIT})
SELECT model_name, coalesce(h.n_used + h.n_skipped, 0) AS n_holdout, coalesce(h.n_skipped, 0) AS n_bad,
       n_holdout > 0 AND n_bad = 0 AS passed,
       {expand_template("CASE WHEN passed THEN h.@ END AS @", ["mse", "mae", "r2"])},
       CASE WHEN passed THEN h.rmsle END AS holdout_rmsle, CASE WHEN passed THEN o.rmsle END AS oof_rmsle
FROM (SELECT DISTINCT model_name FROM errors)
LEFT JOIN (FROM errors WHERE split_name = 'holdout') h USING (model_name)
LEFT JOIN (FROM errors WHERE split_name = 'oof') o USING (model_name)
"""

LOG_ERRORS = f"""
SELECT model_name, split_name, count(*) AS n_rows,
       sqrt(avg((ln(1 + label) - ln(1 + safe_prediction)) ** 2)) AS rmsle,
       sqrt(avg((ln(1 + label) - least(safe_prediction, ln({_MAX_DOUBLE}))) ** 2)) AS rmsle_exp
FROM ({ATTACHED_PREDICTIONS})
WHERE label IS NOT NULL
GROUP BY ALL
"""

HOLDOUT_PREDICTIONS = f"""
SELECT model_name, row_id, flightdate, dep_airport, tail_number, flight_order, label AS arr_delay,
       round_even(greatest(prediction, 0) * 10, 0) / 10 AS predicted_arr_delay
FROM ({LABELED_PREDICTIONS})
WHERE usable AND split_name = 'holdout'
"""

AIRCRAFT_SERIES = f"""
WITH answers AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY row_id) AS place FROM ({HOLDOUT_PREDICTIONS})),
chosen AS (SELECT model_name, tail_number, min(place) AS series_no FROM answers WHERE place <= 4 GROUP BY ALL)
SELECT model_name, CAST(series_no AS INT) AS series_no, tail_number,
       CAST(row_number() OVER (PARTITION BY model_name, series_no ORDER BY flightdate NULLS LAST, row_id) AS INT)
           AS point_no,
       row_id, flightdate, arr_delay, predicted_arr_delay
FROM answers JOIN chosen USING (model_name, tail_number)
"""

SCATTER_COUNTS = f"""
SELECT model_name, arr_delay, predicted_arr_delay, count(*) AS n_flights,
       max(greatest(arr_delay, predicted_arr_delay)) OVER (PARTITION BY model_name) AS axis_max
FROM ({HOLDOUT_PREDICTIONS})
GROUP BY model_name, arr_delay, predicted_arr_delay
"""

_SEGMENT_ERRORS_TEMPLATE = """
SELECT model_name, '@' AS segment, CAST(@ AS VARCHAR) AS segment_value, count(*) AS n_flights,
       avg(label) AS mean_label, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM holdout GROUP BY ALL
"""

ERRORS_BY_SEGMENT = f"""
WITH holdout AS (FROM ({LABELED_PREDICTIONS}) WHERE usable AND split_name = 'holdout')
{expand_template(_SEGMENT_ERRORS_TEMPLATE, ["tail_number", "airline", "dep_airport", "flightdate"], "UNION ALL")}
"""

_BLENDED_PREDICTION = "w_linear * linear + w_forest * forest + w_boosted * boosted"

GRID_BLEND = f"""
WITH scored AS (
    SELECT row_id, split_name, {CLIPPED_DELAY} AS label,
           {expand_template("max(prediction) FILTER (model_name = '@') AS @", ["linear", "forest", "boosted"])}
    FROM model_scores JOIN ({NORMALIZED_FLIGHTS}) USING (row_id)
    WHERE isfinite(prediction)
    GROUP BY ALL
    HAVING linear + forest + boosted IS NOT NULL),
grid AS (
    SELECT i / 20 AS w_linear, j / 20 AS w_forest, (20 - i - j) / 20 AS w_boosted
    FROM (SELECT i, unnest(range(21 - i)) AS j FROM range(21) steps(i))),
best AS (
    SELECT * FROM grid
    ORDER BY (SELECT round(avg(({_BLENDED_PREDICTION} - label) ** 2), 9) FROM scored WHERE split_name = 'oof'),
             w_linear DESC, w_forest DESC
    LIMIT 1)
SELECT row_id, label, w_linear, w_forest, w_boosted, round({_BLENDED_PREDICTION}, 6) AS blended
FROM (SELECT *, {expand_template("(SELECT @ FROM best) AS @", ["w_linear", "w_forest", "w_boosted"])} FROM scored)
WHERE split_name = 'holdout'
"""
