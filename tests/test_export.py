"""Tests for the size and number of exported files, using synthetic flights."""

import gzip

import pytest

from aerolag.operators.skew import TASK_ROWS
from aerolag.plans.ingestion import export_flights_csv
from tests.datasets import write_tables

N_ROWS = 1_200
AIRLINE = 'Made "up",\nairline'


@pytest.fixture
def flights(tmp_path) -> str:
    rows = [
        {"row_id": n, "flightdate": "2023-01-05", "airline": AIRLINE}
        for n in range(N_ROWS, 0, -1)
    ]
    return write_tables(tmp_path / "in", flights=rows)


def test_gzip_export_overwrites_uncompressed_export_with_same_content(
    spark, flights, tmp_path
):
    def read_part_files() -> list[bytes]:
        return [
            file.read_bytes()
            for file in sorted(tmp_path.glob("out/flights_csv/part-*"))
        ]

    expected = sorted(
        export_flights_csv(
            spark, flights, f"{tmp_path}/out", compression=None
        ).collect()
    )
    uncompressed = read_part_files()
    assert (
        sorted(export_flights_csv(spark, flights, f"{tmp_path}/out").collect())
        == expected
    )
    assert list(map(gzip.decompress, read_part_files())) == uncompressed
    assert 4 * sum(map(len, read_part_files())) < sum(map(len, uncompressed))


def test_export_file_count_scales_with_row_count(spark, flights, tmp_path, configure):
    configure(TASK_ROWS, N_ROWS // 20)
    exported = export_flights_csv(spark, flights, f"{tmp_path}/out").select(
        "position", "row_id", "airline"
    )
    assert sorted(exported.collect()) == [(n, n, AIRLINE) for n in range(1, N_ROWS + 1)]
    assert len(list(tmp_path.glob("out/flights_csv/part-*"))) >= 20
