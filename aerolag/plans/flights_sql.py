"""DuckDB SQL for the shared flight logic: input normalization, time ordering and delay clipping."""

from aerolag.sources.schemas import WEATHER_MEASURES

FLIGHT_DOUBLE_COLUMNS = (
    "dep_delay",
    "arr_delay",
    "delay_carrier",
    "delay_weather",
    "delay_nas",
    "delay_security",
    "delay_lastaircraft",
)
FLIGHT_NUMERIC_COLUMNS = (
    "dep_delay",
    "dep_delay_tag",
    "arr_delay",
    "flight_duration",
    *FLIGHT_DOUBLE_COLUMNS[2:],
    "aircraft_age",
)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render ``template`` for each name, replacing every ``@``, and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def try_parse_date(expr: str) -> str:
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({expr} AS DATE) END"


PART_OF_DAY = "CASE deptime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 END"
TIME_ORDER = "flightdate NULLS LAST, deptime_order NULLS LAST, row_id"
CLIPPED_DELAY = (
    "CASE WHEN arr_delay < 0 THEN 0 WHEN arr_delay > 60 THEN 60 ELSE arr_delay END"
)
NAN_TO_NULL_TEMPLATE = "CASE WHEN NOT isnan(@) THEN @ END AS @"

NORMALIZED_FLIGHTS = f"""
SELECT * REPLACE ({try_parse_date("flightdate")} AS flightdate, {expand_template(NAN_TO_NULL_TEMPLATE, FLIGHT_DOUBLE_COLUMNS)}),
       {PART_OF_DAY} AS deptime_order
FROM flights
"""

NORMALIZED_WEATHER = f"""
SELECT * REPLACE ({expand_template(NAN_TO_NULL_TEMPLATE, WEATHER_MEASURES)}), {try_parse_date("obs_date")} AS obs_day FROM weather
"""
