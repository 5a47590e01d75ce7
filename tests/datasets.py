"""Builders for small test datasets. All records here, including the corrupted ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aerolag.sources import schemas

SCHEMAS = {
    "flights": schemas.FLIGHTS,
    "weather": schemas.WEATHER,
    "flight_lines": schemas.LINES,
    "weather_lines": schemas.LINES,
    "model_scores": schemas.MODEL_SCORES,
}

EDGE_CASE_STRINGS = (
    "",
    " ",
    "N/A",
    "null",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nends\n",
    " padded ",
    "tab\t",
    "#comment",
    "a.b`c",
    "${spark.app.name}",
    "it's",
    "﻿mark",
    "\U0001f6eb",
    "￥",
    "é",
    "é",
    "É",
)
EDGE_CASE_DATES = (
    None,
    "",
    "2023-02-30",
    "2023-2-3",
    " 2023-01-05",
    "2023-01-05\n",
    "2023-01-05 00:00:00",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "٢٠٢٣-٠١-٠٥",
)

_RAW_FIELDS = '2024-01-02|Alpha|N1|ATL|"Town, QA"|Morning|1|1|minor|JFK|City|7|minor|90|short|0|0|0|0|0|Maker|M-1|4'
FLIGHT_FIELDS = dict(zip(schemas.FLIGHT_RECORD.names, _RAW_FIELDS.split("|")))
_TEXT_COLUMNS = (
    "airline",
    "tail_number",
    "dep_airport",
    "arr_airport",
    "deptime_label",
    "manufacturer",
)


def make_flight_line(**overrides: str) -> str:
    """Build a CSV flight record from valid defaults, overriding the given raw fields."""
    return ",".join((FLIGHT_FIELDS | overrides).values())


def make_line_records(
    texts: Sequence[str | None], first_id: int = 1, file_name: str = "made_up.csv"
) -> list[dict]:
    return [
        {"line_id": i, "file_name": file_name, "line_text": text}
        for i, text in enumerate(texts, start=first_id)
    ]


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), path
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the tables to ``folder`` and return its path. Omitted columns are null and omitted tables are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def make_adversarial_tables(data_dir: str) -> dict[str, list[dict]]:
    """Return the tables in ``data_dir``, shuffled, with hot keys, duplicates and edge-case values injected."""
    tables = read_tables(data_dir)
    rng = random.Random(7)
    flights = tables["flights"]
    template = next(
        f for f in flights if f["dep_airport"] == "ATL" and None not in f.values()
    )
    for flight in flights:
        draw = rng.random()
        if draw < 0.2:
            flight.update(
                template
                | {"row_id": flight["row_id"], "arr_delay": flight["arr_delay"]}
            )
        elif draw < 0.35:
            flight["tail_number"] = template["tail_number"]
        elif draw < 0.5:
            flight["tail_number"] = None
        elif draw < 0.55:
            flight["flightdate"] = rng.choice(EDGE_CASE_DATES)
        elif draw < 0.65:
            column = rng.choice(_TEXT_COLUMNS)
            flight[column] = rng.choice([*EDGE_CASE_STRINGS, None, None])
        elif draw < 0.75:
            flight["arr_delay"] = rng.choice(
                [math.nan, None, -0.0, rng.uniform(-20, 90)]
            )
    for flight, row_id in zip(flights, [-(2**63), -5, 0, 2**63 - 1]):
        flight["row_id"] = row_id

    hot_key = {"obs_date": template["flightdate"], "airport_id": "ATL"}
    tables["weather"] += [
        hot_key | {"tmin": math.nan, "tmax": 3.5},
        hot_key | {"airport_id": None, "pres": 990.0},
    ]
    tables["weather"] += [
        {"obs_date": day or "", "airport_id": "ATL", "tmin": 1.0}
        for day in EDGE_CASE_DATES
    ]

    hot_tail = template["tail_number"]
    edge_lines = [
        None,
        "",
        " ",
        ",",
        '"',
        "FlightDate",
        make_flight_line() + ",",
        make_flight_line(airline='a"b'),
    ]
    edge_lines += [
        make_flight_line(airline='"a"b'),
        make_flight_line(aircraft_age='"4'),
        make_flight_line(airline='"NA"'),
    ]
    edge_lines += [
        make_flight_line(airline='"' + text.replace('"', '""') + '"')
        for text in EDGE_CASE_STRINGS
    ]
    edge_lines += [
        make_flight_line(arr_delay=text)
        for text in ("1e3", "+1", "1.", ".5", "-0", "9" * 400, " 1", '"2.5"')
    ]
    edge_lines += [
        make_flight_line(aircraft_age=text)
        for text in ("2147483647", "2147483648", "1.0", "007", "-", "9" * 19)
    ]
    edge_lines += [
        make_flight_line(flightdate=day or "", tail_number=hot_tail)
        for day in EDGE_CASE_DATES
    ]
    late_days = ("2023-01-01", "2023-06-15", template["flightdate"], "NA")
    edge_lines += [
        make_flight_line(flightdate=day, tail_number=tail)
        for day in late_days
        for tail in (hot_tail, "", "UNKNOWN")
    ]
    tables["flight_lines"] += make_line_records(edge_lines, first_id=1_000_000)

    def make_score(
        row_id: int, model: str, split: str, prediction: float | None
    ) -> dict:
        return {
            "row_id": row_id,
            "model_name": model,
            "split_name": split,
            "prediction": prediction,
        }

    on_time_ids = [
        f["row_id"]
        for f in flights
        if f["arr_delay"] is not None and f["arr_delay"] <= 0
    ]
    edge_predictions = [None, math.nan, math.inf, -math.inf, 12.25, 0.05, 1e6, -0.0]
    tables["model_scores"] += [
        make_score(i, "Odd model", "holdout", p)
        for i, p in zip(on_time_ids, edge_predictions)
    ]
    tables["model_scores"] += [
        make_score(i, "perfect", "holdout", 0.0) for i in on_time_ids[:900]
    ]
    tables["model_scores"] += [
        make_score(on_time_ids[0], "", "oof", 1.0),
        make_score(10**9, "lost", "holdout", 1.0),
    ]
    tables["model_scores"] += [make_score(on_time_ids[0], "LINEAR", "Holdout", 1.0)]

    for rows in tables.values():
        rng.shuffle(rows)
    return tables
