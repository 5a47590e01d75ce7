from pathlib import Path

import pytest
from aerolag.plans.ingestion_sql import ACCEPTED_FLIGHTS, REJECTED_LINES
from aerolag.plans.weather_sql import FLIGHTS_WITH_WEATHER
from aerolag.runtime import create_local_dataframe
from aerolag.sources import id_buckets
from aerolag.sources.keyed_table import KeyedTable
from aerolag.streaming import features, final_tables_sql, ingestion, scoring
from aerolag.streaming.runner import Pace
from tests.comparison import assert_matches_sql
from tests.datasets import read_tables, write_table

ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)


class FileArrivalSimulator:
    """Simulate a file source where one table arrives as three files, each with rows spanning the whole year."""

    def __init__(self, source_dir: str, base_dir: Path, streamed_table: str):
        self.data_dir = str(base_dir / "data")
        self.output = str(base_dir / "out")
        self._streamed = streamed_table
        tables = read_tables(source_dir)
        self._rows = tables.pop(streamed_table)
        for name, rows in tables.items():
            write_table(Path(self.data_dir, f"{name}.parquet"), name, rows)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            path = Path(self.data_dir, f"{self._streamed}.parquet", f"{part}.parquet")
            write_table(path, self._streamed, self._rows[part::3])

    def run(self, spark, job):
        return job(spark, self.data_dir, self.output, ONE_FILE_PER_BATCH)


def fail_after(action):
    """Wrap ``action`` to raise after it runs, leaving the micro-batch written but not committed."""

    def write_then_raise(*args):
        action(*args)
        raise RuntimeError("stopped on purpose")

    return write_then_raise


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (
            features.stream_daily_departures,
            "flights",
            final_tables_sql.DAILY_DEPARTURES,
        ),
        (
            features.stream_aircraft_history,
            "flights",
            final_tables_sql.LATEST_AIRCRAFT_FLIGHTS,
        ),
        (scoring.stream_error_metrics, "model_scores", final_tables_sql.DAILY_ERRORS),
    ],
    ids=["departures", "history", "errors"],
)
def test_upsert_jobs_are_idempotent_across_restarts_and_batch_replay(
    spark, hostile_dir, tmp_path, monkeypatch, job, streamed, sql
):
    simulator = FileArrivalSimulator(hostile_dir, tmp_path, streamed)
    simulator.deliver(2)
    simulator.run(spark, job)
    simulator.deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", fail_after(KeyedTable.upsert))
        simulator.run(spark, job)
    assert_matches_sql(simulator.run(spark, job), sql, hostile_dir)


def test_ingestion_is_idempotent_across_restarts_and_batch_replay(
    spark, hostile_dir, tmp_path, monkeypatch
):
    simulator = FileArrivalSimulator(hostile_dir, tmp_path, "flight_lines")
    simulator.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(ingestion, "append_batch", fail_after(ingestion.append_batch))
        simulator.run(spark, ingestion.stream_ingest_flights)
    simulator.deliver(0)
    stats_df = simulator.run(spark, ingestion.stream_ingest_flights)

    accepted_df, quarantine_df = (
        spark.read.parquet(f"{simulator.output}/{name}")
        for name in ("flights", "flights_quarantine")
    )
    rejected_sql = f"SELECT * EXCLUDE (source) FROM ({REJECTED_LINES}) WHERE source = 'flight_lines'"
    assert_matches_sql(stats_df, final_tables_sql.FILE_INGESTION_STATS, hostile_dir)
    assert_matches_sql(accepted_df.drop("batch_id"), ACCEPTED_FLIGHTS, hostile_dir)
    assert_matches_sql(quarantine_df.drop("batch_id"), rejected_sql, hostile_dir)


def test_enrichment_resumes_from_checkpoint(spark, hostile_dir, tmp_path):
    simulator = FileArrivalSimulator(hostile_dir, tmp_path, "flights")
    for parts in ([1], [], [0, 2]):
        simulator.deliver(*parts)
        enriched_df = simulator.run(spark, features.stream_weather_enrichment)
    assert_matches_sql(enriched_df, FLIGHTS_WITH_WEATHER, hostile_dir)


def test_stream_without_input_files_returns_empty_table(spark, small_dir, tmp_path):
    simulator = FileArrivalSimulator(small_dir, tmp_path, "flights")
    Path(simulator.data_dir, "flights.parquet").mkdir()
    enriched_df = simulator.run(spark, features.stream_weather_enrichment)
    assert enriched_df.isEmpty() and enriched_df.columns[-1] == "tempdiff"
    assert simulator.run(spark, features.stream_daily_departures).isEmpty()


def test_aircraft_history_defers_compaction_until_deltas_accumulate(
    spark, small_dir, tmp_path
):
    flights = read_tables(small_dir)["flights"]
    data_dir = str(tmp_path / "data")

    def process_batch(name: str, rows) -> set[Path]:
        write_table(
            Path(data_dir, "flights.parquet", f"{name}.parquet"), "flights", rows
        )
        history_df = features.stream_aircraft_history(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert_matches_sql(
            history_df, final_tables_sql.LATEST_AIRCRAFT_FLIGHTS, data_dir
        )
        return set(tmp_path.glob("out/aircraft/*/*.parquet"))

    base_files = process_batch("most", flights[:3_000])
    assert (
        process_batch("few", [flights[-1], flights[-2] | {"tail_number": "new"}])
        == base_files
    )
    assert spark.read.parquet(f"{tmp_path}/out/aircraft-deltas/1").count() <= 2
    assert process_batch("rest", flights[3_000:-2]) != base_files


def test_id_lookup_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_buckets, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(id_buckets, "IDS_PER_BLOCK", 10)
    id_buckets.IdBuckets.open(spark.range(2_000).toDF("row_id"), f"{tmp_path}/labels")
    reopened = id_buckets.IdBuckets.open(
        spark.range(0).toDF("row_id"), f"{tmp_path}/labels"
    )
    candidates_df = reopened.around(
        create_local_dataframe(spark, [(3,), (1_990,), (1_991,)], "row_id long")
    )
    ids, files = map(
        set, zip(*candidates_df.selectExpr("row_id", "input_file_name()").collect())
    )
    assert {3, 1_990, 1_991} < ids and len(files) <= 2 and reopened.n_buckets == 20
    assert reopened.around(create_local_dataframe(spark, [], "row_id long")).isEmpty()
