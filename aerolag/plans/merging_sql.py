"""DuckDB SQL for the history features after a merge, computed as a full rebuild from both sources."""

from aerolag.plans.flights_sql import PART_OF_DAY, NORMALIZED_FLIGHTS
from aerolag.plans.history_sql import with_day_features, with_previous_delay
from aerolag.plans.ingestion_sql import ACCEPTED_FLIGHTS

_ORDER = "flightdate NULLS LAST, deptime_order NULLS LAST, source != 'flights', row_id"
_COMBINED_FLIGHTS = f"""
SELECT 'flights' AS source, * FROM ({NORMALIZED_FLIGHTS})
UNION ALL
SELECT 'flight_lines', *, {PART_OF_DAY} FROM ({ACCEPTED_FLIGHTS})
"""

MERGED_HISTORY = f"""
SELECT source, row_id, tail_number, flightdate, delay_lastaircraft, flight_order, previousflights_delay
FROM ({with_day_features(with_previous_delay(_COMBINED_FLIGHTS, _ORDER), _ORDER)})
"""
