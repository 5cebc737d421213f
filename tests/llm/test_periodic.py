"""Runs against a search that tries every period at every word. All texts are made up for the tests."""

import hashlib
import random
import re

from tidewatch.llm.periodic import find_runs, run_report


def plain_runs(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4 + "a", "é é x\n" * 40, "a a b b " * 9]
    for _ in range(400):
        parts = []
        for _ in range(rng.randint(1, 6)):
            block = rng.choices("abc", k=rng.randint(1, 12))
            n = rng.randint(1, 7) * len(block) + rng.randint(0, len(block))
            parts += (block * 8)[:n]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    block = [str(i % 700) for i in range(1500)]
    return texts + [" ".join(block * 5 + block[:7]), "z " * 300_000]


def test_runs_equal_plain_search(spark):
    texts = odd_texts()
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int").coalesce(3)
    got = find_runs(table)
    for row in got.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = plain_runs(words) if len(words) < 100_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row["runs"]] == runs, texts[row["doc_id"]]
        assert row["collapsed"] == collapsed(words, runs)
    assert got.count() == len(rows) and find_runs(table.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    texts = ["x y " * 5 + "q " + "a " * 5 + "a", None, "a b c " * 4 + "x y " * 4]
    report = run_report(find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    rows = {r["doc_id"]: r for r in report.collect()}
    assert tuple(rows[0])[1:6] == (2, 11, 6, 1, 6000)
    assert tuple(rows[1])[1:6] == (0, None, None, None, None)
    assert tuple(rows[2])[1:6] == (2, 0, 12, 3, 4000)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0]["runs_sha256"] == sha("0,10,2\n11,6,1\n") and rows[0]["collapsed_sha256"] == sha("x y q a")
    assert rows[1]["runs_sha256"] == rows[1]["collapsed_sha256"] == sha("")
