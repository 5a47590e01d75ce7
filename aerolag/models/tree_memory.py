"""Limit concurrent tree fits to the available executor memory.

Spark ML caches a binned copy of the rows for each fit and reads it once per tree level. When these
copies evict each other they spill to disk, and every level then has to deserialise them.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TREE_BYTES_PER_CORE_KEY = "spark.aerolag.treeBytesPerCore"
DEFAULT_TREE_BYTES_PER_CORE = 384 * 1024 * 1024

# Per-row overhead on top of the bins: label, weight, and per-tree sample counts or the residual.
_ROW_BYTES = 160
_BIN_BYTES = 4

_reservation_condition = threading.Condition()
_reservations: list[int] = []


@contextmanager
def room_for_trees(spark: SparkSession, n_rows: int, n_inputs: int) -> Iterator[None]:
    """Reserve memory for a tree fit, blocking until it is available. A fit that exceeds the budget runs alone."""
    bytes_per_core = int(
        spark.conf.get(TREE_BYTES_PER_CORE_KEY, str(DEFAULT_TREE_BYTES_PER_CORE))
    )
    budget_bytes = bytes_per_core * spark.sparkContext.defaultParallelism
    required_bytes = n_rows * (_ROW_BYTES + _BIN_BYTES * n_inputs)
    with _reservation_condition:
        _reservation_condition.wait_for(
            lambda: not _reservations
            or sum(_reservations) + required_bytes <= budget_bytes
        )
        _reservations.append(required_bytes)
    try:
        yield
    finally:
        with _reservation_condition:
            _reservations.remove(required_bytes)
            _reservation_condition.notify_all()
