"""Test reports on a small synthetic flight dataset against hand-computed values."""

import datetime
import math
import sys

import pytest

from aerolag.plans import (
    cleaning,
    dates,
    encoding,
    evaluation,
    ingestion,
    preparation,
    quality,
    study,
)
from tests.comparison import assert_same_rows
from tests.datasets import make_line_records, read_tables, write_tables

MONDAY = datetime.date(2023, 1, 2)
TUESDAY = datetime.date(2023, 1, 3)
FLIGHT_COLUMNS = "row_id flightdate tail_number airline dep_airport arr_airport arr_delay flight_duration".split()
FLIGHTS = [
    (1, "2023-01-03", "N1", "Alpha", "ATL", "JFK", 90, 100),
    (2, "2023-01-02", "N1", "Alpha", "ATL", "JFK", -10, None),
    (3, "2023-01-02", "N2", "Beta", "ATL", "ORD", 30, 61),
    (4, "2023-01-02", None, "Beta", "JFK", "ATL", math.nan, 50),
    (5, "pending", "N1", "Alpha", "ATL", "JFK", 10, 999),
]
WEATHER = [
    ("2023-01-02", "ATL", 5),
    ("2023-01-03", "ATL", 1),
    ("2023-01-02", "JFK", 0),
    ("2023-01-02", "JFK", 0),
    ("2023-01-03", "JFK", 2),
    ("2023-01-03", "JFK", 3),
]
SCORES = [
    (1, "a", "holdout", 56.0),
    (2, "a", "holdout", -2.0),
    (3, "a", "holdout", 30.0),
    (4, "b", "oof", math.nan),
    (9, "b", "oof", 1.0),
    (2, "b", "holdout", math.inf),
]
WEATHER_LINES = [
    "time,airport_id,tmin,tmax,prcp,snow,wspd,pres",
    "2024-01-01,ATL,1,2.5,trace,NA,3,1000",
    "2024-01-02,ATL,-4,7,0,,,1001",
    "cut,short",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    flight_defaults = dict(
        deptime_label="Morning",
        distance_type="short",
        manufacturer="M",
        aircraft_model="M",
        aircraft_age=4,
    )
    weather_defaults = dict(tmax=9, prcp=0, snow=0, wspd=5, pres=1000)
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        flights=[flight_defaults | dict(zip(FLIGHT_COLUMNS, row)) for row in FLIGHTS],
        weather=[
            weather_defaults | dict(zip(["obs_date", "airport_id", "tmin"], row))
            for row in WEATHER
        ],
        model_scores=[
            dict(zip(["row_id", "model_name", "split_name", "prediction"], row))
            for row in SCORES
        ],
        weather_lines=make_line_records(WEATHER_LINES),
    )


def test_check_weather_keys(spark, data_dir):
    assert sorted(quality.check_weather_keys(spark, data_dir).collect()) == [
        (MONDAY, "JFK", "repeated", 2, 1, 1, 1),
        (MONDAY, "ORD", "absent", 0, 0, 0, 1),
        (TUESDAY, "JFK", "conflicting", 2, 2, 0, 1),
    ]


def test_errors_by_segment(spark, data_dir):
    n1_metrics = (2, 30, 3, math.sqrt(10))
    n2_metrics = (1, 30, 0, 0)
    expected = {
        ("tail_number", "N1"): n1_metrics,
        ("tail_number", "N2"): n2_metrics,
        ("airline", "Alpha"): n1_metrics,
        ("airline", "Beta"): n2_metrics,
        ("dep_airport", "ATL"): (3, 30, 2, math.sqrt(20 / 3)),
        ("flightdate", "2023-01-02"): (2, 15, 1, math.sqrt(2)),
        ("flightdate", "2023-01-03"): (1, 60, 4, 4),
    }
    actual = evaluation.errors_by_segment(spark, data_dir).collect()
    assert_same_rows(
        actual, [("a", *segment, *metrics) for segment, metrics in expected.items()]
    )


def test_log_error_scores(spark, data_dir):
    log_scale_rmse = math.sqrt(
        ((56 - math.log(61)) ** 2 + (30 - math.log(31)) ** 2) / 3
    )
    max_log = math.log(sys.float_info.max)
    expected = [
        ("a", "holdout", 3, math.log(61 / 57) / math.sqrt(3), log_scale_rmse),
        ("b", "holdout", 1, max_log, max_log),
    ]
    assert_same_rows(evaluation.log_error_scores(spark, data_dir).collect(), expected)


def test_attach_predictions(spark, data_dir):
    assert sorted(evaluation.attach_predictions(spark, data_dir).collect()) == [
        (1, "a", "holdout", TUESDAY, "N1", 60, "ok", 56, 56),
        (2, "a", "holdout", MONDAY, "N1", 0, "ok", -2, 0),
        (2, "b", "holdout", MONDAY, "N1", 0, "infinite", None, sys.float_info.max),
        (3, "a", "holdout", MONDAY, "N2", 30, "ok", 30, 30),
        (4, "b", "oof", MONDAY, None, None, "missing", None, 0),
        (9, "b", "oof", None, None, None, "ok", 1, 1),
    ]


def test_missing_prediction_guard(spark, data_dir):
    assert sorted(evaluation.missing_prediction_guard(spark, data_dir).collect()) == [
        ("a", "holdout", 3, 0, 0, 0, False),
        ("b", "holdout", 1, 0, 0, 1, False),
        ("b", "oof", 2, 2, 1, 0, True),
    ]


def test_aircraft_delay_series(spark, data_dir):
    assert sorted(evaluation.aircraft_delay_series(spark, data_dir).collect()) == [
        ("a", 1, "N1", 1, 2, MONDAY, 0, 0),
        ("a", 1, "N1", 2, 1, TUESDAY, 60, 56),
        ("a", 3, "N2", 1, 3, MONDAY, 30, 30),
    ]


def test_target_encoding_with_one_flight_per_fold(spark, data_dir):
    encoded_df = encoding.target_encode_aircraft(spark, data_dir, smoothing=3).select(
        "row_id", "n_seen", "encoded"
    )
    assert_same_rows(
        encoded_df.collect(),
        [
            (1, 2, (10 + 40) / 5),
            (2, 2, (70 + 100) / 5),
            (3, 0, 70 / 3),
            (5, 2, 150 / 5),
        ],
    )


def test_infer_csv_types(spark, data_dir):
    actual = sorted(ingestion.infer_csv_types(spark, data_dir).collect())
    assert actual[:23] == [
        ("flight_lines", position, None, 0, 0, 0, 0, "double")
        for position in range(1, 24)
    ]
    assert [row[2:] for row in actual[23:]] == [
        ("time", 0, 0, 0, 2, "string"),
        ("airport_id", 0, 0, 0, 2, "string"),
        ("tmin", 0, 2, 0, 0, "bigint"),
        ("tmax", 0, 1, 1, 0, "double"),
        ("prcp", 0, 1, 0, 1, "string"),
        ("snow", 2, 0, 0, 0, "double"),
        ("wspd", 1, 1, 0, 0, "double"),
        ("pres", 0, 2, 0, 0, "bigint"),
    ]


def test_missing_value_report(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in preparation.missing_value_report(spark, data_dir).collect()
        if row.n_missing
    }
    date_dependent_cols = [
        "flightdate",
        "obs_date_dep",
        "airport_id_dep",
        "daily_departure_count",
        "day_of_week",
    ]
    missing_counts = dict.fromkeys([*date_dependent_cols, "flight_month"], 1)
    missing_counts |= {
        "obs_date": 2,
        "airport_id": 2,
        "tail_number": 2,
        "flight_order": 3,
    }
    assert actual == {name: (8, n, 0) for name, n in missing_counts.items()}


def test_row_counts_when_arrival_weather_join_duplicates_every_flight(
    spark, data_dir, tmp_path
):
    tables = read_tables(data_dir)
    flights = [
        tables["flights"][1] | {"row_id": row_id, "flight_duration": 90}
        for row_id in range(10)
    ]
    input_dir = write_tables(tmp_path, flights=flights, weather=tables["weather"])
    counts = [
        row[2:] for row in study.preparation_row_counts(spark, input_dir).collect()
    ]
    assert counts == [(10, 10), (4, 4), (8, 4), (8, 4), (8, 4), (8, 4), (5, 3), (3, 2)]


def test_delay_weather_correlations(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in quality.delay_weather_correlations(spark, data_dir).collect()
    }
    assert actual.pop(("ATL", "tmin")) == (3, pytest.approx(-math.sqrt(3) / 2))
    assert len(actual) == 11 and all(
        stats == ({"ATL": 3, "JFK": 0}[key[0]], None) for key, stats in actual.items()
    )


def test_training_medians_exclude_holdout_rows(spark, data_dir):
    imputed_df = cleaning.impute_with_train_medians(spark, data_dir).drop(
        "aircraft_age"
    )
    assert sorted(imputed_df.collect()) == [
        (1, "train", 90, 100, None),
        (2, "train", -10, 61, None),
        (3, "train", 30, 61, None),
        (4, "train", None, 50, None),
        (5, "holdout", 10, 999, None),
    ]


def test_dates_are_parsed_with_per_input_formats(spark, tmp_path, caplog):
    raw_dates = ["2023-01-02", "01/02/2023", "20230103", "1/2/2023", "02/30/2023", None]
    flights = [
        {"row_id": row_id, "flightdate": day, "dep_airport": "ATL"}
        for row_id, day in enumerate(raw_dates)
    ]
    weather_keys = [
        ("2023-01-02", "ATL"),
        ("20230102", "ATL"),
        ("01/02/2023", "ATL"),
        ("2023-01-03", None),
    ]
    weather = [
        {"obs_date": day, "airport_id": airport} for day, airport in weather_keys
    ]
    input_dir = write_tables(tmp_path, flights=flights, weather=weather)
    assert sorted(dates.align_input_dates(spark, input_dir).collect()) == [
        (0, MONDAY, "yyyy-MM-dd", 0, 2),
        (1, MONDAY, "MM/dd/yyyy", 0, 2),
        (2, TUESDAY, "yyyyMMdd", 1, 0),
        *((row_id, None, None, 0, 0) for row_id in (3, 4, 5)),
    ]
    assert (
        "2 dates of flights fit no" in caplog.text
        and "1 dates of weather fit no" in caplog.text
    )


def test_loads_csv_files_with_different_headers(spark, tmp_path):
    files = {
        "a": "\nx,y\n.5,one\nx,y\n1,2,3",
        "b": 'Y,"x"\nNA, 1E2 \n"open,1',
        "c": "x,x\n1,2",
        "d": "y\n7",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    cells_df = ingestion.load_by_header(
        spark, f"{tmp_path}/*.csv", f"{tmp_path}/out", "any"
    )
    assert sorted(cells_df.collect()) == [
        (3, "x", True, 0.5, None),
        (3, "y", False, None, "one"),
        (7, "Y", True, None, None),
        (7, "x", True, 100, None),
        (12, "y", False, None, "7"),
    ]
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("any", "any_quarantine")
    )
    assert accepted_df.columns == ["line_id", "Y", "x", "y_"]
    assert sorted(accepted_df.collect()) == [
        (3, None, 0.5, "one"),
        (7, None, 100, None),
        (12, None, None, "7"),
    ]
    assert dict(quarantine_df.select("line_id", "reason").collect()) == {
        5: "shape",
        8: "shape",
        10: "header",
    }
