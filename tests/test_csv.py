"""Tests for CSV parsing and export. All input lines, including the malformed ones, are synthetic."""

import csv
import datetime
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from aerolag.errors import InputError
from aerolag.plans.dates import DateFormats
from aerolag.plans.ingestion import FLIGHT_FEED, WEATHER_FEED, Dialect
from aerolag.runtime import create_local_dataframe
from aerolag.sources import schemas
from aerolag.sources.csv_files import (
    sort_for_write,
    read_csv,
    read_text_lines,
    with_file_position,
    write_csv,
)
from aerolag.sources.csv_inference import infer_columns
from aerolag.sources.csv_lines import (
    MISSING_TOKENS,
    CsvLayout,
    get_accepted_records,
    parse_lines,
)
from tests.comparison import read_csv_folder
from tests.datasets import EDGE_CASE_STRINGS, make_flight_line

edge_case_text = st.text(
    st.sampled_from("ab ,\"\\'#\t\0é\U0001f6eb") | st.characters(codec="utf-8"),
    max_size=8,
)
fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def make_lines_df(spark, texts):
    return create_local_dataframe(
        spark, [(i, "made_up.csv", text) for i, text in enumerate(texts)], schemas.LINES
    )


def test_parse_lines_assigns_first_matching_verdict(spark):
    expected = {
        None: "skipped",
        "": "skipped",
        "FlightDate,cut short": "skipped",
        make_flight_line(): "accepted",
        make_flight_line(
            flightdate='"NA"', arr_delay="#N/A", aircraft_age='"-07"'
        ): "accepted",
        make_flight_line(aircraft_model='"' + 'x"",' * 50_000 + '"'): "accepted",
        " ": "shape",
        make_flight_line() + ",": "shape",
        make_flight_line(airline='Al"pha', arr_delay="x"): "shape",
        make_flight_line(airline='"Alpha" '): "shape",
        make_flight_line(aircraft_age='"4'): "shape",
        make_flight_line(arr_delay="1e3", flightdate="soon"): "number",
        make_flight_line(arr_delay="9" * 400): "number",
        make_flight_line(aircraft_age="2147483648"): "number",
        make_flight_line(aircraft_age="4.0"): "number",
        make_flight_line(flightdate="2023-02-29"): "date",
    }
    parsed = parse_lines(make_lines_df(spark, expected), FLIGHT_FEED.layout)
    assert dict(parsed.select("line_text", "verdict").collect()) == expected


@given(st.lists(st.tuples(edge_case_text, edge_case_text), min_size=30, max_size=60))
@fast_settings
def test_parses_stdlib_csv_writer_output(spark, records):
    def to_csv_line(record) -> str:
        csv.writer(buffer := io.StringIO()).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    layout = CsvLayout("no such header", StructType.fromDDL("a string, b string"))
    parsed = get_accepted_records(
        parse_lines(make_lines_df(spark, map(to_csv_line, records)), layout)
    ).drop("line_id")
    assert parsed.collect() == [
        tuple(None if text in MISSING_TOKENS else text for text in pair)
        for pair in records
    ]


@given(
    st.lists(
        edge_case_text | st.sampled_from(EDGE_CASE_STRINGS), min_size=40, max_size=80
    )
)
@fast_settings
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    path = f"{tmp_path_factory.mktemp('export')}/texts"
    df = create_local_dataframe(
        spark,
        [(i, text, text) for i, text in enumerate(texts)],
        "id int, middle string, last string",
    )
    write_csv(df, path)
    expected = [(i, text or None, text or None) for i, text in enumerate(texts)]
    assert sorted(read_csv(spark, path, df.schema).collect()) == expected


def test_sort_order_is_preserved_across_part_files(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(2_000).selectExpr("id", "nullif(id % 3, 0) AS day").repartition(5)
    write_csv(sort_for_write(df, ["day", "id"]), f"{tmp_path}/out")
    expected = [*range(1, 2_000, 3), *range(2, 2_000, 3), *range(0, 2_000, 3)]
    numbered = with_file_position(
        read_csv(spark, f"{tmp_path}/out", df.schema), "position"
    )
    assert len(list(tmp_path.glob("out/*.csv"))) > 3
    assert read_csv_folder(tmp_path / "out").id.tolist() == expected
    assert dict(numbered.select("position", "id").collect()) == dict(
        enumerate(expected, start=1)
    )


def test_line_numbers_are_independent_of_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "b.csv").write_text("".join(f"{n}\r\n" for n in range(501, 801)))
    (tmp_path / "a.csv").write_text("".join(f"{n}\n" for n in range(1, 501)))
    lines = sorted(read_text_lines(spark, str(tmp_path)).collect())
    assert lines == [
        (n, "a.csv" if n <= 500 else "b.csv", str(n)) for n in range(1, 801)
    ]


def test_ingest_returns_typed_rows_and_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        "FlightDate,Airline",
        make_flight_line(),
        make_flight_line(arr_delay="12 min"),
    ]
    (tmp_path / "week.csv").write_text("\n".join(lines))
    typed = FLIGHT_FEED.ingest(spark, f"{tmp_path}/week.csv", f"{tmp_path}/out")
    (flight,) = typed.collect()
    assert (flight.row_id, flight.flightdate, flight.dep_cityname) == (
        2,
        datetime.date(2024, 1, 2),
        "Town, QA",
    )
    quarantine = spark.read.parquet(f"{tmp_path}/out/flights_quarantine")
    assert quarantine.drop("line_text").collect() == [(3, "week.csv", "number")]


def test_parse_supports_custom_date_format(spark, tmp_path):
    (tmp_path / "week.csv").write_text(
        "\n".join([make_flight_line(flightdate="1/2/2024 00:00"), make_flight_line()])
    )
    parsed = FLIGHT_FEED.parse(
        spark,
        f"{tmp_path}/week.csv",
        Dialect(dates=DateFormats(flights=["M/d/yyyy HH:mm"])),
    )
    dates_by_verdict = dict(parsed.select("verdict", "record.flightdate").collect())
    assert dates_by_verdict == {"accepted": datetime.date(2024, 1, 2), "date": None}


def test_follow_header_resolves_columns_per_file(spark, tmp_path):
    files = {
        "a": "time,airport_id,tmin,tmax\n2024-01-01,ATL,1,9",
        "b": "TMAX,tmin,time,airport_id\n8,2,2024-01-02,JFK",
    }
    for folder, content in files.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "weather.csv").write_text(content)
    parsed = WEATHER_FEED.parse(
        spark, f"{tmp_path}/*/weather.csv", Dialect(follow_header=True)
    )
    assert sorted(row[2:] for row in get_accepted_records(parsed).collect()) == [
        ("ATL", 1, 9),
        ("JFK", 2, 8),
    ]

    (tmp_path / "b/weather.csv").write_text("time,airport_id,tmin,tmax,snow\n")
    with pytest.raises(InputError, match="b/weather.csv has other columns"):
        WEATHER_FEED.parse(
            spark, f"{tmp_path}/*/weather.csv", Dialect(follow_header=True)
        )


def test_ingest_logs_rejected_line_counts(spark, tmp_path, caplog):
    (tmp_path / "week.csv").write_text(
        "\n".join(
            [make_flight_line() + ",extra"] * 3 + [make_flight_line(arr_delay="x")]
        )
    )
    FLIGHT_FEED.ingest(spark, f"{tmp_path}/week.csv", f"{tmp_path}/out")
    assert (
        "0 lines accepted, 4 rejected, 3 for a bad shape, 1 for a bad number"
        in caplog.text
    )


def test_infer_columns_ignores_extra_header_field(spark):
    lines = make_lines_df(
        spark, ["FlightDate," + ",".join("abcdefghijklmnopqrstuvw"), make_flight_line()]
    )
    assert sorted(
        row.position for row in infer_columns(lines, FLIGHT_FEED.layout).collect()
    ) == list(range(1, 24))
