"""Result files that lose nothing. The keys are made up for the tests."""

import os

import pytest
from tidewatch.operators.events import encode_events
from tidewatch.functions.parsing import with_event_fields

KEYS = [None, "", "%", "%2C", "A,B", '"q"', "(x)", "two\nlines", "\r", " pad ", "é\\n", "a\r\n,b%%"]


def test_encoded_events_parse_back(spark):
    rows = [(i, key, 0.1 * i - 1, 10**12 + i) for i, key in enumerate(KEYS) if key is not None]
    events = spark.createDataFrame(rows, "line_id long, key string, price double, ts_ms long")
    back = with_event_fields(encode_events(events)).select("line_id", "key", "price", "ts_ms")
    assert sorted(map(tuple, back.collect())) == rows
