"""End-to-end CLI tests. The CSV inputs are synthetic, and their columns differ from the declared schema."""

import pandas as pd
import pytest

from aerolag.cli import discover_jobs, main
from aerolag.plans import study
from tests.comparison import read_csv_folder


def run(*args) -> int:
    return main(list(map(str, args)))


@pytest.fixture
def csv_files(small_dir, tmp_path) -> list:
    flights = pd.read_parquet(f"{small_dir}/flights.parquet").drop(
        columns=["row_id", "dep_delay_tag", "aircraft_age"]
    )
    flights = (
        flights.astype({"flight_duration": "Int64"})
        .assign(seats=150, state="QA")
        .rename(columns=str.title)
    )
    flights[flights.columns[::-1]].to_csv(
        tmp_path / "flights.csv", index=False, na_rep="NA"
    )
    weather = pd.read_parquet(f"{small_dir}/weather.parquet").rename(
        columns={"obs_date": "time"}
    )
    weather.assign(tavg=(weather.tmin + weather.tmax) / 2).to_csv(
        tmp_path / "weather.csv", index=False
    )
    return [tmp_path / "flights.csv", tmp_path / "weather.csv"]


def test_study_with_custom_columns_resumes_after_failure(
    spark, csv_files, tmp_path, monkeypatch
):
    command = [
        "study",
        *csv_files,
        tmp_path / "out",
        "--follow-header",
        "--resume",
        "--minutes=0",
        "--folds=2",
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(study, "run_blend_experiment", lambda *_: 1 / 0)
        run(*command)
    monkeypatch.setattr(
        study,
        "run_csv_preparation",
        lambda *_: pytest.fail("the prepared table must be reused"),
    )
    assert run(*command) == 0

    prepared = read_csv_folder(tmp_path / "out/prepared_csv")
    assert {"seats", "tavg", "tavg_dep"} < set(
        prepared.columns
    ) and "state" not in prepared.columns
    assert (
        set()
        < set(read_csv_folder(tmp_path / "out/answers").row_id)
        < set(prepared.row_id)
    )


def test_train_and_compose_accept_wide_csv_table(spark, small_dir, tmp_path):
    inputs = [f"{small_dir}/flights.parquet", f"{small_dir}/weather.parquet"]
    assert run("prepare", *inputs, tmp_path, "--all-airports", "--fraction=0.5") == 0
    for command in ("train", "compose"):
        assert (
            run(
                command,
                tmp_path / "prepared_csv",
                tmp_path / command,
                "--minutes=0",
                "--folds=2",
            )
            == 0
        )
        assert read_csv_folder(tmp_path / command / "metrics").r2.min() > 0.15

    assert (
        run(
            "predict",
            tmp_path / "compose/model",
            tmp_path / "prepared_csv",
            tmp_path / "again",
        )
        == 0
    )
    prediction_dfs = (
        pd.read_parquet(tmp_path / name / "predictions")
        for name in ("compose", "again")
    )
    holdout, rescored = (df.groupby("row_id").prediction.max() for df in prediction_dfs)
    assert rescored[holdout.index].tolist() == pytest.approx(holdout.tolist())


def test_job_error_is_reported_without_traceback(spark, tmp_path, caplog):
    assert run("train", tmp_path / "nowhere", tmp_path / "out") == 1
    assert "does not exist" in caplog.text


def test_jobs_are_discovered_and_have_docstrings():
    jobs = discover_jobs()
    assert {"prepare_features", "check_dates", "stream_error_metrics"} < jobs.keys()
    assert all(job.__doc__ for job in jobs.values())
