"""Passages against a search of every window. All texts are made up for the tests."""

import random
import re

from tidewatch.llm.winnowing import find_passages


def plain(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(documents, items):
    windows = {}
    for item, text in items:
        words = plain(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words and item is not None else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = []
    for doc, text in documents:
        words, hit, found = plain(text), set(), set()
        for size in range(1, 11):
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        out.append((doc, len(words), len(hit), sorted(found)))
    return out


def test_passages_equal_plain_search(spark):
    rng = random.Random(3)
    kinds = ["".join(rng.choices("abcdé9", k=4)) for _ in range(300)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(w.title() if rng.random() < 0.2 else w for w in rng.choices(kinds, k=n))
    items = [(i, text(rng.randint(10, 60))) for i in range(60)] + [(70, text(9)), (71, "one"), (72, "two words"), (73, None), (74, "?"), (None, text(30))]
    items += [items[0], (75, items[0][1] + " " + items[1][1]), (100, "same same same same same same same same same same same")]
    documents = [(0, None), (1, ""), (2, "one"), (3, text(3000)), (4, "same " * 5000), (5, "-- ONE_two words?")]
    for i in range(6, 400):
        source = plain(rng.choice(items)[1])
        lo = rng.randint(0, max(0, len(source) - 9))
        parts = [text(rng.randint(0, 30)), " ".join(source[lo:lo + rng.randint(7, 25)]), text(rng.randint(0, 30))]
        documents.append((i, " ".join(parts)))
    documents += documents[:20]
    table = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, row string, passage int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = [(r[0], r[1], r[2], list(r[3])) for r in find_passages(spark, table, tests).collect()]
    assert sorted(got, key=str) == sorted(expected(documents, items), key=str)
    assert {r["n_hit"] for r in find_passages(spark, table, tests.limit(0)).collect()} == {0}
    assert find_passages(spark, table.limit(0), tests).count() == 0
