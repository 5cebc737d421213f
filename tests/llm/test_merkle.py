"""The manifest against a plain Python version. All rows are made up for the tests."""

import random
from hashlib import sha256

import pytest

from tidewatch.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, seen string, tree string, place long, path long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and per node the (before, after) digests up to it."""
    paths, spot = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, spot):
            low = i - i % 3
            path.append(("".join(nodes[low:i]), "".join(nodes[i + 1:low + 3])))
        nodes, spot = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in spot]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r, r[1]))):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = [tree([leaf(r, r[1]) for r in groups[s]]) for s in names]
    root, outer = tree([x[0] for x in inner])
    out = []
    for source, (subroot, paths), last in zip(names, inner, outer):
        for row, path in zip(groups[source], paths):
            now = leaf(row, row[5])
            for before, after in path + last:
                now = digest(before, now, after)
            out.append((row[0], leaf(row, row[1]), subroot, root, "".join(b + a for b, a in path + last), now, now == root))
    return out


def rows_of(sizes):
    rng, rows = random.Random(4), []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "é\nb", "a", "long " * rng.randint(1, 500)])
            rows.append((len(rows), text, rng.choice([None, "en"]), source, rng.choice([None, 3]), rng.choice([text, "other"]), "x", 1, 2))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 4, None: 1, "": 3}, {"big": merkle.BLOCK * 4 + 5, None: 28, "ä": 1, "z": 82, "Z": merkle.BLOCK}])
def test_manifest_equals_plain_version(spark, sizes):
    rows = rows_of(sizes)
    got = merkle.prove_documents(spark, spark.createDataFrame(rows, SCHEMA), "seen").collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 3)
    rows = rows_of({"a": 28, "b": 5, None: 1})
    got = merkle.prove_documents(spark, spark.createDataFrame(rows, SCHEMA), "seen").collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_repeated_rows_and_an_empty_table(spark):
    rows = rows_of({"a": 3, None: 2}) * 3
    table = spark.createDataFrame(rows, SCHEMA)
    got = merkle.prove_documents(spark, table).collect()
    assert len(got) == 15 and all(r["verified"] for r in got)
    assert merkle.prove_documents(spark, table.limit(0)).count() == 0
