"""Column expressions that turn raw text lines into typed values.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never moves rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result-file layouts written by the engines under test, as field names in
# file order.
LAYOUT_FIELDS = {
    "aggregate_tuple": ["key", "latency_ms", "avg_price", "n", "max_ts_ms", "ingest_ms"],
    "aggregate_csv": ["key", "latency_ms", "max_ts_ms", "avg_price", "n", "ingest_ms"],
    "join_tuple": ["latency_ms", "max_ts_ms", "ingest_ms"],
}

RESULT_FIELD_TYPES = {
    "key": "string",
    "latency_ms": "long",
    "avg_price": "double",
    "n": "long",
    "max_ts_ms": "long",
    "ingest_ms": "long",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object_text(line) -> Column:
    """The text from the first ``{`` on; null when the line has none.

    Generators that pad records to a fixed size leave spaces, NUL bytes and
    junk in front of the object.
    """
    line = _col(line)
    pos = F.instr(line, "{")
    return F.when(pos > 0, line.substr(pos, F.length(line)))


def with_event_fields(df, line_col: str = "line"):
    """Add ``ok, key, price, ts_ms`` parsed from ``line_col``.

    A line is good when, after the padding is cut, it is one JSON object and nothing else, with a string ``key``, a
    ``value`` that reads as a finite number and a ``ts`` written as an integer. Quoted and bare numbers give equal values,
    and ``12.0`` is no integer either way. Extra fields are ignored, also those that repeat a name, and keys are kept
    exactly as sent. For a bad line ``ok`` is false and the values are null. So that repeated names do not spoil an object,
    the session's ``spark.sql.variant.allowDuplicateKeys`` is switched on.

    The object is parsed as the only element of an array, which text behind it would spoil. Its three fields are taken out in one
    pass. Parsed values come out of a generator, which Spark evaluates exactly once per row; a plain expression would be
    repeated in every filter and projection that uses it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    array = F.concat(F.lit("["), json_object_text(F.col(line_col)), F.lit("]"))
    objects = F.try_variant_get(F.try_parse_json(array), "$", "array<struct<key: variant, value: string, ts: variant>>")
    out = df.select("*", F.explode(F.array(objects)).alias("_json"))
    sent = F.col("_json")[0]
    text = lambda field, kinds: F.when(F.schema_of_variant(field).isin(kinds), F.try_variant_get(field, "$", "string"))
    typed = F.struct(text(sent["key"], ["STRING"]).alias("key"),
                     F.when(~sent["value"].rlike(r"[0-9.][dDfF]\s*$"), sent["value"].try_cast("double")).alias("price"),
                     text(sent["ts"], ["STRING", "BIGINT"]).try_cast("long").alias("ts_ms"))
    out = out.select("*", F.explode(F.array(F.when(F.size("_json") == 1, typed))).alias("_event"))
    event = F.col("_event")
    ok = event["key"].isNotNull() & (F.abs(event["price"]) < float("inf")) & event["ts_ms"].isNotNull()
    return (out.withColumn("ok", F.coalesce(ok, F.lit(False)))
               .withColumns({c: F.when(F.col("ok"), event[c]) for c in ("key", "price", "ts_ms")})
               .drop("_json", "_event"))


# Characters that a text field of a comma-delimited line cannot hold as they are, and how they are written. The percent
# sign comes first, so that undoing the list from its end restores any text.
ESCAPES = [("%", "%25"), (",", "%2C"), ("(", "%28"), (")", "%29"), ('"', "%22"), ("\n", "%0A"), ("\r", "%0D")]


def escape_text(text) -> Column:
    """A text as one field of a delimited line: null as an empty field, an empty text as a lone ``%``."""
    text = _col(text)
    out = text
    for char, code in ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(code))
    return F.when(text.isNull(), "").when(text == "", "%").otherwise(out)


def unescape_text(field) -> Column:
    """The text that ``escape_text`` wrote."""
    field = _col(field)
    out = field
    for char, code in reversed(ESCAPES):
        out = F.replace(out, F.lit(code), F.lit(char))
    return F.when(field == "%", "").when(field != "", out)


def delimited_line(df, columns) -> Column:
    """The columns of ``df`` as one comma-delimited line; nulls are empty fields, texts are escaped."""
    kinds = dict(df.dtypes)
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return F.concat_ws(",", *[escape_text(c) if kinds[c] == "string" else plain(c) for c in columns])


def delimited_fields(line, fields: dict[str, str]) -> list[Column]:
    """The typed columns of a line that ``delimited_line`` wrote, given their names and types in order."""
    parts = F.split(_col(line), ",", -1)
    return [(unescape_text(parts[i]) if kind == "string" else parts[i].try_cast(kind)).alias(name)
            for i, (name, kind) in enumerate(fields.items())]


def latency_value(line) -> Column:
    """A latency sample: an optional minus sign and digits, spaces trimmed.

    Decimals, words, blank lines and values beyond the long range give null.
    """
    text = F.trim(_col(line))
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))


def is_committed_path(path) -> Column:
    """False for files below a ``_temporary`` folder (uncommitted attempts)."""
    return ~F.contains(F.concat(F.lit("/"), _col(path), F.lit("/")), F.lit("/_temporary/"))


def clean_result_line(line) -> Column:
    """Strip parentheses and a trailing carriage return from a result line."""
    text = F.replace(F.replace(_col(line), F.lit("("), F.lit("")), F.lit(")"), F.lit(""))
    return F.when(F.contains(text, F.lit("\r")), F.regexp_replace(text, "\r+$", "")).otherwise(text)


def result_fields(text, layout: str) -> dict[str, Column]:
    """Typed fields of a cleaned result line in one layout.

    Returns a mapping from field name to a column that is null when the text
    does not have this layout's field count or a numeric field does not read
    as its type. ``avg_price`` accepts ``NaN`` and ``Infinity``.
    """
    names = LAYOUT_FIELDS[layout]
    parts = F.split(_col(text), ",", -1)
    out = {}
    for i, name in enumerate(names):
        raw = F.try_element_at(parts, F.lit(i + 1))
        kind = RESULT_FIELD_TYPES[name]
        out[name] = raw if kind == "string" else raw.try_cast(kind)
    return out


def event_wire_line(key, price, ts_ms) -> Column:
    """Canonical wire line: ``{"key":"K","value":"P","ts":"T"}``.

    All three values are JSON strings, with no white space outside them; the
    price text reads back as exactly the same double.
    """
    return F.to_json(
        F.struct(
            _col(key).alias("key"),
            _col(price).cast("string").alias("value"),
            _col(ts_ms).cast("string").alias("ts"),
        )
    )
