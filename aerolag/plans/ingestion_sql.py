"""DuckDB SQL for parsing CSV feeds and for the CSV export."""

from pyspark.sql.types import StructType

from aerolag.plans.flights_sql import (
    NORMALIZED_FLIGHTS,
    TIME_ORDER,
    expand_template,
    try_parse_date,
)
from aerolag.sources.csv_lines import MISSING_TOKENS
from aerolag.sources.schemas import FLIGHT_RECORD, WEATHER_RECORD

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_FIELDS = f"""[
    CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
    FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)]"""


def _split_lines(table: str, header_prefix: str, n_fields: int) -> str:
    return f"""
    SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{{n_fields - 1}}}') AS well_shaped,
           [CASE WHEN field NOT IN {MISSING_TOKENS} THEN field END FOR field IN {_FIELDS}] AS fields
    FROM {table}
    WHERE line_text != '' AND NOT starts_with(line_text, '{header_prefix}')
    """


def _cast_field_sql(expr: str, dtype: str) -> str:
    if dtype == "date":
        return try_parse_date(expr)
    if dtype == "string":
        return expr
    pattern = "-?[0-9]+" if dtype == "int" else r"-?[0-9]+(\.[0-9]+)?"
    cast_expr = f"TRY_CAST({expr} AS {dtype})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _validate_lines_sql(table: str, header_prefix: str, schema: StructType) -> str:
    columns = [
        (f"fields[{position}]", f.name, f.dataType.simpleString())
        for position, f in enumerate(schema, start=1)
    ]

    def any_cast_failed(*dtypes: str) -> str:
        return " OR ".join(
            f"({expr} IS NOT NULL AND {name} IS NULL)"
            for expr, name, dtype in columns
            if dtype in dtypes
        )

    return f"""
    SELECT *, CASE WHEN NOT well_shaped THEN 'shape'
                   WHEN {any_cast_failed("int", "double")} THEN 'number'
                   WHEN {any_cast_failed("date")} THEN 'date' END AS reason
    FROM (SELECT *, {", ".join(f"{_cast_field_sql(expr, dtype)} AS {name}" for expr, name, dtype in columns)}
          FROM ({_split_lines(table, header_prefix, len(schema))}))
    """


def _infer_types_sql(table: str, header_prefix: str, n_fields: int) -> str:
    return f"""
    SELECT '{table}' AS source, CAST(position AS INT) AS position,
           (SELECT {_FIELDS} FROM {table} WHERE starts_with(line_text, '{header_prefix}')
            ORDER BY line_id LIMIT 1)[position] AS column_name,
           {expand_template("count(*) FILTER (kind = '@') AS n_@", ["missing", "whole", "decimal", "text"])}
    FROM range(1, {n_fields + 1}) places(position)
    LEFT JOIN (
        SELECT position,
               CASE WHEN field IS NULL THEN 'missing'
                    WHEN regexp_full_match(field, '-?[0-9]{{1,18}}') THEN 'whole'
                    WHEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?') THEN 'decimal'
                    ELSE 'text' END AS kind
        FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS position
              FROM ({_split_lines(table, header_prefix, n_fields)}) WHERE well_shaped)
    ) USING (position)
    GROUP BY position
    """


VALIDATED_FLIGHT_LINES = _validate_lines_sql(
    "flight_lines", "FlightDate,", FLIGHT_RECORD
)
VALIDATED_WEATHER_LINES = _validate_lines_sql("weather_lines", "time,", WEATHER_RECORD)

ACCEPTED_FLIGHTS = f"""
SELECT line_id AS row_id, {expand_template("@", FLIGHT_RECORD.names)} FROM ({VALIDATED_FLIGHT_LINES}) WHERE reason IS NULL
"""

ACCEPTED_WEATHER = f"""
SELECT line_id, {expand_template("@", WEATHER_RECORD.names)} FROM ({VALIDATED_WEATHER_LINES}) WHERE reason IS NULL
"""

REJECTED_LINES = f"""
SELECT 'flight_lines' AS source, line_id, file_name, reason, line_text
FROM ({VALIDATED_FLIGHT_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather_lines', line_id, file_name, reason, line_text
FROM ({VALIDATED_WEATHER_LINES}) WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""
SELECT *, CASE WHEN n_text > 0 THEN 'string'
               WHEN n_whole > 0 AND n_decimal + n_missing = 0 THEN 'bigint'
               ELSE 'double' END AS inferred_type
FROM ({_infer_types_sql("flight_lines", "FlightDate,", len(FLIGHT_RECORD))}
      UNION ALL {_infer_types_sql("weather_lines", "time,", len(WEATHER_RECORD))})
"""

_TEXT_COLUMNS = [
    field.name for field in FLIGHT_RECORD if field.dataType.simpleString() == "string"
]

EXPORTED_FLIGHTS = f"""
SELECT row_number() OVER (ORDER BY {TIME_ORDER}) AS position,
       * EXCLUDE (deptime_order) REPLACE ({expand_template("nullif(@, '') AS @", _TEXT_COLUMNS)})
FROM ({NORMALIZED_FLIGHTS})
"""
