"""Operators against plain versions of their rules, over whole tables; the pipeline stage by stage."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tidewatch.llm import queries
from tidewatch.llm.jaccard import near_duplicates
from tidewatch.llm.ordinal import classify_quality
from tidewatch.llm.storage import Workspace
from tidewatch.llm.url_filters import host_and_path, judge_pages, matching_rule
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, folder, name):
    return spark.read.parquet(f"{data_dir(folder)}/{name}.parquet")


def texts_of(spark, folder):
    return [(r["doc_id"], r["text"] or "") for r in table(spark, folder, "documents").select("doc_id", "text").collect()]


def windows_of(text):
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def auc(rows):
    """How often a row of class 1 scores above one of class 0; ``rows`` are pairs of score and class."""
    one, zero = ([s for s, c in rows if c == k] for k in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in one for b in zero) / (len(one) * len(zero))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_statistics(spark, folder):
    def plain(text):
        words = WORD.findall(text)
        uses, lines, repeated = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)), Counter(), set()
        for i in range(len(words) - 4):
            if uses[tuple(words[i:i + 5])] > 1:
                repeated.update(range(i, i + 5))
        lines.update(line for line in text.split("\n") if WORD.search(line))
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated),
                len(words) < 10 or 100 * len(repeated) > 20 * len(words))

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = [(r["doc_id"], tuple(r[c] for c in columns)) for r in queries.document_quality(spark, data_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(((i, plain(t)) for i, t in texts_of(spark, folder)), key=str)


def test_no_link_between_similar_texts_is_lost(spark):
    sets = {i: windows_of(t) for i, t in texts_of(spark, "sf0.01")}
    holders, shared = defaultdict(list), Counter()
    for i, windows in sorted(sets.items()):
        for w in windows:
            shared.update((j, i) for j in holders[w])
            holders[w].append(i)
    linked = [(a, b) for (a, b), n in shared.items() if n >= 0.8 * (len(sets[a]) + len(sets[b]) - n) - 1e-9]
    links, root = Counter(x for pair in linked for x in pair), {i: i for i in sets}
    for _ in range(len(linked)):
        before = dict(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in queries.document_classes(spark, data_dir("sf0.01")).collect()}
    assert linked and got == {i: (root[i], links[i]) for i in sets}


def test_word_order_counts_in_short_texts(spark):
    texts = ["a b c", "c a b", "a  b\nc", "a b", "b", "a a b", ""]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6}


def test_single_word_likelihoods(spark):
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for i, t in texts_of(spark, "sf0.01")}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(x for i, words in tokens.items() if not held[i] for x in words)
    total, floor = sum(counts.values()), 0.1 * (len(counts) + 1)
    for r in queries.document_likelihoods(spark, data_dir("sf0.01")).collect():
        words = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == \
            (held[r["doc_id"]], len(words), sum(x in counts for x in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[x] + 0.1) / (total + floor)) for x in words), rel_tol=1e-9)


def test_classifiers_rank_texts_they_have_not_seen(spark):
    documents, labels = table(spark, "sf0.1", "documents"), table(spark, "sf0.1", "labels")
    toxic = queries.document_toxicity(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").where("toxic is not null")
    assert auc([(r["score"], r["toxic"]) for r in toxic.collect()]) > 0.9
    known, unseen = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0 and quality is not null")
    graded = classify_quality(documents, known).join(unseen, "doc_id")
    assert auc([(r["expected_grade"], r["quality"]) for r in graded.collect()]) > 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_url_rules(spark, folder):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

    def plain(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(rule), rule) for _, rule in rules
                if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        return host, path, max(fits)[1] if fits else None

    pages = table(spark, folder, "pages").select("url")
    parts = pages.select("url", *[c.alias(n) for n, c in zip(("host", "path"), host_and_path(pages["url"]))])
    for r in parts.select("*", matching_rule(parts["host"], parts["path"], rules)["rule"].alias("rule")).collect():
        assert (r["host"], r["path"], r["rule"]) == plain(r["url"])


def test_every_canonical_link_of_a_page_counts(spark):
    html = "<link rel=canonical href='http://x.test/'><p></p><LINK href=\"http://bad.test/\" rel=\"canonical\">"
    pages = spark.createDataFrame([(1, "http://a.test/", html), (2, "http://x.test/", None)], "page_id long, url string, html string")
    none = spark.createDataFrame([], "a string, b string")
    assert {r["verdict"] for r in judge_pages(pages, none, [("block", "bad.test/")]).collect()} == {"block"}
    assert judge_pages(pages.limit(0), none, [("block", "bad.test/")]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_pages(spark, folder):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in table(spark, folder, "pages").collect()]
    newest = {}
    for i, body in pages:
        if len(body) >= 1000:
            newest[body] = max(i, newest.get(body, i))
    if len({i for i, _ in pages}) < len(pages):
        pytest.skip("repeated page ids leave open which copy is kept")
    expected = [(i, len(b), hashlib.sha1(b).hexdigest(), *(("response", None) if newest.get(b, i) == i else ("revisit", newest[b]))) for i, b in pages]
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, queries.archived_pages(spark, data_dir(folder)).select(*columns).collect())) == sorted(expected)


@pytest.mark.parametrize("folder,rows", [("sf0.01", None), ("odd", None), ("odd", 0)])
def test_pipeline_stages_keep_whole_documents(spark, folder, rows):
    docs = table(spark, folder, "documents")
    space, whole = Workspace(spark, "stages"), docs.distinct().count()
    docs = docs if rows is None else docs.limit(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = space.table(stage(spark, docs, data_dir(folder)))
        assert kept.schema == docs.schema and kept.exceptAll(docs).count() == 0, name
        # what one stage drops, the next may find gone already; each drops something from the whole table
        assert rows == 0 or stage(spark, table(spark, folder, "documents"), data_dir(folder)).distinct().count() < whole, name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir(folder))
    assert packed.select("doc_id").distinct().count() == docs.count()
