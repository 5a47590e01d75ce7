"""DuckDB SQL for joining weather to flights."""

from aerolag.plans.flights_sql import (
    NORMALIZED_FLIGHTS,
    NORMALIZED_WEATHER,
    expand_template,
)
from aerolag.sources.schemas import WEATHER

WEATHER_COLUMNS = (*WEATHER.names, *(f"{name}_dep" for name in WEATHER.names))


def with_weather(flights_sql: str, weather_sql: str = NORMALIZED_WEATHER) -> str:
    return f"""
    SELECT f.*, {expand_template("a.@", WEATHER.names)}, {expand_template("d.@ AS @_dep", WEATHER.names)}
    FROM ({flights_sql}) f
    LEFT JOIN ({weather_sql}) a ON a.obs_day = f.flightdate AND a.airport_id IS NOT DISTINCT FROM f.arr_airport
    LEFT JOIN ({weather_sql}) d ON d.obs_day = f.flightdate AND d.airport_id IS NOT DISTINCT FROM f.dep_airport
    """


FLIGHTS_WITH_WEATHER = f"""
SELECT row_id, flightdate, dep_airport, arr_airport, {expand_template("@", WEATHER_COLUMNS)}, tmax - tmin AS tempdiff
FROM ({with_weather(NORMALIZED_FLIGHTS)})
"""
