"""DuckDB SQL for the blend experiment's train/holdout split and the row counts per stage."""

from aerolag.plans.flights_sql import NORMALIZED_FLIGHTS, NORMALIZED_WEATHER
from aerolag.plans.preparation_sql import PREPARED_HUB_SAMPLE
from aerolag.plans.splits_sql import IS_SAMPLED
from aerolag.plans.weather_sql import with_weather


def split_complete_rows(prepared_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY md5('split:42:' || row_id), flight_order)
              <= ceil(0.3 * count(*) OVER ()) AS is_holdout
    FROM ({prepared_sql})
    WHERE COLUMNS(*) IS NOT NULL
    """


_STAGES = {
    "read": "flights",
    "sampled": "sampled",
    "arrival_weather": f"""
        sampled LEFT JOIN ({NORMALIZED_WEATHER}) ON obs_day = flightdate AND airport_id IS NOT DISTINCT FROM arr_airport""",
    "departure_weather": f"({with_weather('FROM sampled')})",
    "hub": "prepared",
    "complete": "complete",
    "train": "complete WHERE NOT is_holdout",
    "holdout": "complete WHERE is_holdout",
}
_COUNTS = "count(*) AS n_rows, count(DISTINCT row_id) AS n_flights"
_STAGE_COUNTS = " UNION ALL ".join(
    f"SELECT {stage_no} AS stage_no, '{name}' AS stage, {_COUNTS} FROM {from_clause}"
    for stage_no, (name, from_clause) in enumerate(_STAGES.items(), start=1)
)

ROW_COUNTS_BY_STAGE = f"""
WITH sampled AS (SELECT * FROM ({NORMALIZED_FLIGHTS}) QUALIFY {IS_SAMPLED}),
prepared AS ({PREPARED_HUB_SAMPLE}),
complete AS ({split_complete_rows("FROM prepared")})
{_STAGE_COUNTS}
"""
