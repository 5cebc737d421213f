import pytest

from tidewatch.functions.parsing import with_event_fields


@pytest.mark.parametrize("line,expected", [
    ('{ "key":"AF","value":"12.5","ts": "1000"}', ("AF", 12.5, 1000)),
    ('{"key":"AF","value":12.5,"ts":1000}  ', ("AF", 12.5, 1000)),
    (' \x00\x00{"key":"AX","value":"7","ts":"2","note":{"key":5}}', ("AX", 7.0, 2)),
    ('{"key":"AF","value":"7","ts":"2","x":1,"x":{"y":1,"y":2}}', ("AF", 7.0, 2)),
    ('{"key":"AF","value":"7","ts":"12.0"}', None),
    ('{"key":"AF","value":"7","ts":12.0}', None),
    ('{"key":"AF","value":"12.0","ts":" 12 "}', ("AF", 12.0, 12)),
    ('{"key":"AF","value":12.0,"ts":12}', ("AF", 12.0, 12)),
    ('{"key":"AF","value":"NaN","ts":"2"}', None),
    ('{"key":"AF","value":"-Infinity","ts":"2"}', None),
    ('{"key":"AF","value":"1e999","ts":"2"}', None),
    ('{"key":"AF","value":-1.5e3,"ts":-2}', ("AF", -1500.0, -2)),
    ('{"key":5,"value":"7","ts":"2"}', None),
    ('{"key":{"a":1},"value":"7","ts":"2"}', None),
    ('{"key":null,"value":"7","ts":"2"}', None),
    ('{"key":"AF","value":"7","ts":"2"} x', None),
    ('{"key":"AF","value":"7","ts":"2"},{"key":"AF","value":"7","ts":"2"}', None),
    ('{"key":"AF","value":"1d","ts":"2"}', None),
    ('{"key":"AF","value":"7"}', None),
    ('{"key":"AF","value":"7","ts":"2"', None),
    ("nope", None),
    ("", None),
])
def test_event_lines_are_parsed_strictly(spark, line, expected):
    row = with_event_fields(spark.createDataFrame([(line,)], "line string")).first()
    assert row["ok"] == (expected is not None)
    assert (row["key"], row["price"], row["ts_ms"]) == (expected or (None, None, None))
