"""Text feeds of endpoints. All lines are made up for the tests."""

import os

from tidewatch.session import work_path
from tidewatch.streaming.text_feeds import ingest_text_feeds, text_feed_lines


def add(folder, source, name, *lines):
    os.makedirs(f"{folder}/source_id={source}", exist_ok=True)
    with open(f"{folder}/source_id={source}/{name}.txt", "w", encoding="utf-8", newline="") as file:
        file.write("".join(lines))


def test_feeds_are_united_and_resume(spark, tmp_path):
    one, two = f"{tmp_path}/one", f"{tmp_path}/two"
    line = lambda key, ts: '{"key":"%s","value":"1.5","ts":"%d"}' % (key, ts)
    add(one, 1, "a", line("é ,", 1) + "\n", "\0 junk" + line("B", 2) + "\r\n", "broken é\n", "\n")
    add(one, 2, "a", line("B", 2) + "\n", line("B", 2) + "\r" + line("C", 3))
    add(two, 7, "a", line("D", 4) + "\n")
    root = work_path(spark, "feeds")
    rows = lambda df: sorted((r["source_id"], r["key"], r["ts_ms"]) for r in df.collect())
    first = [(1, "B", 2), (1, "é ,", 1), (2, "B", 2), (2, "B", 2), (2, "C", 3), (7, "D", 4)]
    assert rows(ingest_text_feeds(spark, [one, two], root)) == first
    assert rows(ingest_text_feeds(spark, [one, two], root)) == first
    add(one, 2, "b", line("E", 5) + "\n")
    add(one, 3, "a", line("F", 6) + "\nno\n")
    assert rows(ingest_text_feeds(spark, [one, two], root)) == sorted([*first, (2, "E", 5), (3, "F", 6)])
    bad = text_feed_lines(spark, root).where("not ok").collect()
    assert sorted((r["source_id"], r["line"]) for r in bad) == [(1, ""), (1, "broken é"), (3, "no")]
