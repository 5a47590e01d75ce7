"""Test that ingestion parses raw lines once without caching them. The input lines are synthetic."""

import pyarrow.parquet as pq
import pytest
from aerolag.plans.ingestion import ingest_flights_csv
from aerolag.sources.staging import staged
from aerolag.streaming.ingestion import stream_ingest_flights
from tests.datasets import write_tables


@pytest.fixture
def delivery(tmp_path) -> str:
    raw_lines = ["FlightDate,Airline", "2024-01-05" + "," * 22, "cut,short"]
    records = [
        {"line_id": n, "file_name": "week.csv", "line_text": text}
        for n, text in enumerate(raw_lines)
    ]
    return write_tables(tmp_path / "in", flight_lines=records)


@pytest.fixture
def without_caching(spark, monkeypatch) -> None:
    def fail_on_persist(*_) -> None:
        raise AssertionError("The lines were cached")

    monkeypatch.setattr(type(spark.range(0)), "persist", fail_on_persist)


def test_staged_table_is_deleted_on_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aerolag.runtime._scratch_root", lambda _: str(tmp_path))
    with pytest.raises(ZeroDivisionError), staged(
        spark.range(3), "numbers"
    ) as staged_df:
        assert staged_df.count() == 3 and any(tmp_path.iterdir())
        raise ZeroDivisionError
    assert not any(tmp_path.iterdir())


def test_batch_ingestion_does_not_cache_lines(
    spark, delivery, tmp_path, without_caching
):
    assert [
        row.row_id
        for row in ingest_flights_csv(spark, delivery, f"{tmp_path}/out").collect()
    ] == [1]
    assert [
        row.line_id
        for row in spark.read.parquet(f"{tmp_path}/out/flights_quarantine").collect()
    ] == [2]


def test_streaming_ingestion_does_not_cache_lines(
    spark, delivery, tmp_path, without_caching
):
    stats_df = stream_ingest_flights(spark, delivery, f"{tmp_path}/out")
    assert stats_df.select(
        "n_lines", "n_skipped", "n_rejected", "n_accepted"
    ).collect() == [(3, 1, 1, 1)]


@pytest.mark.parametrize("load", [ingest_flights_csv, stream_ingest_flights])
def test_accepted_lines_are_staged_without_raw_text(
    spark, delivery, tmp_path, monkeypatch, load
):
    text_by_line_id = {}

    def staged_spy(parsed_df, name: str):
        text_by_line_id.update(parsed_df.select("line_id", "line_text").collect())
        return staged(parsed_df, name)

    monkeypatch.setattr(f"{load.__module__}.staged", staged_spy)
    load(spark, delivery, f"{tmp_path}/out")
    assert text_by_line_id == {0: "FlightDate,Airline", 1: None, 2: "cut,short"}
    assert spark.read.parquet(f"{tmp_path}/out/flights_quarantine").select(
        "line_text"
    ).collect() == [("cut,short",)]
