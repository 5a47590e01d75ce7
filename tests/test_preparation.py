import logging

import pytest

from aerolag.errors import InputError
from aerolag.operators.skew import MIN_SLICE_ROWS
from aerolag.plans.dates import DateFormats
from aerolag.plans.preparation import (
    WHOLE_NETWORK,
    Scope,
    prepare_features_all_airports,
    build_prepared_table,
    read_prepared_csv,
    run_preparation,
)
from aerolag.plans.preparation_sql import PREPARED_HUB_SAMPLE
from tests.comparison import assert_same_rows, read_csv_folder, collect_rows, run_sql
from tests.datasets import write_tables

FLIGHT_COLUMNS = "row_id flightdate tail_number airline dep_airport arr_airport deptime_label arr_delay".split()
FLIGHTS = [
    (1, "2023-01-02", "N1", "Alpha Inc.", "JFK", "ATL", "Night", 90),
    (2, "2023-01-02", "N1", "Alpha Inc.", "ATL", "JFK", "Morning", -10),
    (3, "2023-01-02", "N1", "Alpha Inc.", "ATL", "ORD", "Afternoon", 75),
    (4, "2023-01-02", "N1", "Alpha Inc.", "ATL", "JFK", "Evening", None),
    (5, "2023-01-03", "N1", "Alpha Inc.", "ATL", "JFK", "Morning", 20),
    (6, "2023-01-02", "N2", "Beta", "ATL", "JFK", "Morning", 5),
    (7, "2023-01-02", "N2", "Beta", "ATL", "JFK", "Noon", 30),
    (8, "2023-01-02", None, "Beta", "ATL", "JFK", "Evening", 40),
]
WEATHER = [
    ("2023-01-02", "ATL", 5, 15),
    ("2023-01-02", "JFK", -2, 4),
    ("2023-01-03", "ATL", 6, 18),
    ("2023-01-03", "JFK", None, 7),
    ("pending", "JFK", 0, 1),
]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    flight_defaults = dict(
        flight_duration=90,
        distance_type="short",
        manufacturer="M",
        aircraft_model="M-1",
        aircraft_age=4,
    )
    weather_defaults = dict(prcp=0, snow=0, wspd=5, pres=1000)
    flights = [flight_defaults | dict(zip(FLIGHT_COLUMNS, row)) for row in FLIGHTS]
    weather = [
        weather_defaults | dict(zip(["obs_date", "airport_id", "tmin", "tmax"], row))
        for row in WEATHER
    ]
    input_dir = write_tables(tmp_path / "in", flights=flights, weather=weather)
    return f"{input_dir}/flights.parquet", f"{input_dir}/weather.parquet"


def test_features_match_hand_computed_values(spark, inputs, tmp_path):
    prepared_df = run_preparation(spark, *inputs, f"{tmp_path}/out", Scope(fraction=1))
    history_cols = [
        "arr_delay",
        "delay_lastaircraft",
        "flight_order",
        "previousflights_delay",
    ]
    daily_cols = ["daily_departure_count", "day_of_week", "tempdiff"]
    assert sorted(
        prepared_df.select("row_id", *history_cols, *daily_cols).collect()
    ) == [
        (2, 0, 90, 1, 0, 5, 0, 6),
        (3, 60, -10, 2, 90, 5, 0, 6),
        (4, 30, 75, 3, 80, 5, 0, 6),
        (5, 20, 0, 1, 0, 1, 1, 9),
        (6, 5, 0, 1, 0, 5, 0, 6),
        (7, 30, 5, 2, 0, 5, 0, 6),
        (8, 40, 0, None, 0, 5, 0, 6),
    ]
    assert sorted(row.row_id for row in prepared_df.dropna().collect()) == [2, 4, 5, 6]


def test_rerun_overwrites_previous_output(spark, inputs, tmp_path, caplog):
    caplog.set_level(logging.INFO, "aerolag")
    output_dir = tmp_path / "out"
    run_preparation(spark, *inputs, str(output_dir), WHOLE_NETWORK)
    run_preparation(spark, *inputs, str(output_dir), Scope(fraction=1))

    wide_pdf = read_csv_folder(output_dir / "prepared_csv")
    assert wide_pdf.row_id.tolist() == [2, 6, 3, 4, 8, 7, 5]
    assert wide_pdf.select_dtypes(bool).sum().to_dict() == {
        "airline_Alpha_Inc_e825e3f350124616": 4,
        "airline_Beta": 3,
        "deptime_label_Afternoon": 1,
        "deptime_label_Evening": 2,
        "deptime_label_Morning": 3,
        "deptime_label_Noon": 1,
        "arr_airport_JFK": 6,
        "arr_airport_ORD": 1,
    }
    expected_counts = {
        "flights_profile": 10,
        "weather_profile": 6,
        "correlations": 64,
        "invalid_dates": 1,
    }
    assert {
        name: len(read_csv_folder(output_dir / name)) for name in expected_counts
    } == expected_counts
    assert (
        "1 rows of weather have an invalid date" in caplog.text
        and "First prepared rows" in caplog.text
    )


def test_empty_scope_returns_empty_table_and_skips_correlations(
    spark, inputs, tmp_path
):
    prepared_df = run_preparation(
        spark, *inputs, f"{tmp_path}/out", Scope(airports=["none"])
    )
    assert prepared_df.isEmpty() and len(prepared_df.columns) == 35
    assert not (tmp_path / "out/correlations").exists()


def test_extra_columns_are_preserved_and_imputed(spark, inputs, tmp_path):
    flights_df, weather_df = map(spark.read.parquet, inputs)
    flights_df = flights_df.drop("dep_delay", "aircraft_age").selectExpr(
        "*", "nullif(row_id, 2) AS seats", "'x' AS note"
    )
    flights_df.write.parquet(f"{tmp_path}/open/flights.parquet")
    weather_df.selectExpr("*", "'y' AS note", "1.5D AS latitude").write.parquet(
        f"{tmp_path}/open/weather.parquet"
    )
    row = (
        build_prepared_table(spark, f"{tmp_path}/open", WHOLE_NETWORK)
        .where("row_id = 2")
        .first()
    )
    assert (row.seats, row.note, row.note_arr, row.note_dep) == (5, "x", "y", "y")
    assert not {"latitude", "latitude_dep"} & row.asDict().keys()


def test_accepts_timestamp_date_columns(spark, inputs, tmp_path):
    for path, name, date_col in zip(
        inputs, ("flights", "weather"), ("flightdate", "obs_date")
    ):
        df = spark.read.parquet(path)
        df.withColumn(date_col, df[date_col].try_cast("timestamp_ntz")).write.parquet(
            f"{tmp_path}/typed/{name}.parquet"
        )
    row = (
        build_prepared_table(spark, f"{tmp_path}/typed", WHOLE_NETWORK)
        .where("row_id = 2")
        .first()
    )
    assert (str(row.flightdate), row.obs_date, row.tempdiff) == (
        "2023-01-02",
        "2023-01-02",
        6,
    )


def test_prepared_csv_round_trips_numeric_and_indicator_columns(spark, hostile_dir):
    df = read_prepared_csv(spark, hostile_dir)
    numeric_exprs = [
        f"CAST({name} AS DOUBLE)"
        for name, dtype in df.dtypes
        if dtype in ("double", "bigint")
    ]
    true_count_expr = " + ".join(
        f"int({name})" for name, dtype in df.dtypes if dtype == "boolean"
    )
    expected = run_sql(
        f"SELECT {', '.join(numeric_exprs)}, len(indicators) FROM ({PREPARED_HUB_SAMPLE})",
        hostile_dir,
    )
    assert len(numeric_exprs) == 24
    assert_same_rows(
        collect_rows(df.selectExpr(*numeric_exprs, true_count_expr)),
        collect_rows(expected),
    )


def test_empty_prepared_csv_preserves_columns(spark, empty_dir):
    df = read_prepared_csv(spark, empty_dir)
    assert df.isEmpty() and df.columns[-1] == "tempdiff"


def test_invalid_inputs_raise_before_writing_output(spark, inputs, tmp_path):
    flights_path, weather_path = inputs
    spark.read.parquet(flights_path).drop("tail_number").write.parquet(
        f"{tmp_path}/partial"
    )
    with pytest.raises(InputError, match="weather input does not exist"):
        run_preparation(spark, flights_path, f"{tmp_path}/nowhere", f"{tmp_path}/out")
    with pytest.raises(InputError, match="tail_number"):
        run_preparation(spark, f"{tmp_path}/partial", weather_path, f"{tmp_path}/out")
    with pytest.raises(InputError, match="'pending' in weather"):
        run_preparation(
            spark, flights_path, weather_path, f"{tmp_path}/out", strict_dates=True
        )
    assert not (tmp_path / "out").exists()


def test_one_hot_columns_match_indicator_counts(spark, hostile_dir, tmp_path):
    prepared_df = prepare_features_all_airports(spark, hostile_dir, str(tmp_path))
    indicator_counts = dict(
        prepared_df.selectExpr("explode(indicators) AS name")
        .groupBy("name")
        .count()
        .collect()
    )
    true_counts = (
        spark.read.parquet(f"{tmp_path}/prepared_wide")
        .toArrow()
        .to_pandas()
        .select_dtypes(bool)
        .sum()
    )
    vocabulary = spark.read.parquet(f"{tmp_path}/vocabulary").collect()
    assert {
        f"{row.column_name}_{row.category}": true_counts[row.safe_name]
        for row in vocabulary
    } == indicator_counts


def test_plan_shuffles_once_and_prunes_excluded_columns(spark, small_dir, capsys):
    build_prepared_table(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1
    assert "SinglePartition" not in plan and "dep_cityname" not in plan


def test_slicing_skewed_aircraft_adds_no_scan_or_shuffle_to_final_plan(
    spark, hostile_dir, configure, capsys
):
    configure(MIN_SLICE_ROWS, 100)
    build_prepared_table(spark, hostile_dir, Scope(fraction=1)).explain("formatted")
    plan = capsys.readouterr().out
    assert "carries" in plan and "dep_cityname" not in plan
    assert plan.count("flights.parquet") == plan.count("hashpartitioning") == 1


def test_date_formats_are_configurable_per_input(spark, tmp_path):
    raw_dates = ["01/02/2023", "2023-01-02", "20230102", "1/2/2023", "02/30/2023"]
    flights = [
        {"row_id": row_id, "flightdate": day, "arr_airport": "JFK"}
        for row_id, day in enumerate(raw_dates)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        flights=flights,
        weather=[{"obs_date": "02.01.2023", "airport_id": "JFK"}],
    )
    date_formats = DateFormats(
        flights=["MM/dd/yyyy", "yyyy-MM-dd"], weather=["dd.MM.yyyy"]
    )
    paths = (
        f"{input_dir}/flights.parquet",
        f"{input_dir}/weather.parquet",
        f"{tmp_path}/out",
    )
    prepared_df = run_preparation(spark, *paths, WHOLE_NETWORK, dates=date_formats)
    assert [row.obs_date for row in sorted(prepared_df.collect())] == [
        "2023-01-02"
    ] * 2 + [None] * 3
    assert set(
        read_csv_folder(tmp_path / "out/invalid_dates").date_text.map(str)
    ) == set(raw_dates[2:])
