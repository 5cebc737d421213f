"""Column expressions: parsing, window arithmetic and wire encoding."""

from tidewatch.functions.parsing import (
    clean_result_line,
    event_wire_line,
    is_committed_path,
    json_object_text,
    latency_value,
    result_fields,
)
from tidewatch.functions.timecols import (
    first_window_start,
    floor_div,
    floor_to,
    ms_to_timestamp,
    newest_order_key,
    timestamp_to_ms,
    window_starts,
)

__all__ = [
    "clean_result_line",
    "event_wire_line",
    "first_window_start",
    "floor_div",
    "floor_to",
    "is_committed_path",
    "json_object_text",
    "latency_value",
    "ms_to_timestamp",
    "newest_order_key",
    "result_fields",
    "timestamp_to_ms",
    "window_starts",
]
