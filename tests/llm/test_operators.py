"""Operators on small tables with nulls, empty and repeated texts, and clashing extra columns. All texts are made up."""

import gzip
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm import topk
from tidewatch.llm.bpe import ForcedBoundaryCodec
from tidewatch.llm.components import connected_components
from tidewatch.llm.jaccard import matched_depth, near_duplicates
from tidewatch.llm.ordinal import classify_quality
from tidewatch.llm.outliers import quality_rules
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.storage import Workspace
from tidewatch.llm.suffix_tree import score_texts
from tidewatch.llm.topk import top_inner_products
from tidewatch.llm.toxicity import score_toxicity
from tidewatch.llm.url_filters import judge_pages
from tidewatch.llm.warc import archive_pages, read_archives, salvage, write_archives

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rep long, held boolean"
LABELS = "doc_id long, quality int, toxic int"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    base = words(60, 1)
    texts = [None, "", "  \n", "one", base, base, base + " more", words(60, 2), "a b c d e " * 20, words(4000, 3), "x<|endoftext|>y"]
    return spark.createDataFrame([(i, t, None if i % 2 else "en", None, None, 7, None) for i, t in enumerate(texts)], SCHEMA)


def test_operators_on_odd_and_empty_tables(spark, documents):
    labels = spark.createDataFrame([(4, 1, 0), (8, 0, 0), (7, 1, 1), (None, 1, 0), (9, None, 1)], LABELS)
    for table in (documents, documents.limit(0)):
        n = table.count()
        assert quality_rules(spark, table).count() == n
        assert score_texts(table).count() == n
        for truth in (labels, labels.limit(0)):
            assert classify_quality(table, truth).count() == n
            assert score_toxicity(table, truth).where("score between 0 and 1").count() == n


def test_rules_count_repeats(spark, documents):
    rows = {r["doc_id"]: r for r in quality_rules(spark, documents).collect()}
    assert rows[8]["n_repeat_words"] == 100 and rows[8]["base_failed"] and not rows[8]["kept"]
    assert rows[4]["n_words"] == 60 and rows[4]["n_repeat_words"] == 0 and not rows[4]["base_failed"]
    assert rows[0]["n_words"] == 0 and rows[0]["base_failed"]


def test_small_sources_are_compared_with_their_language(spark):
    rng = random.Random(21)
    junk = lambda: " ".join("".join(rng.choices("#$%&{}ABCXYZ", k=7)) for _ in range(60))
    rows = [(i, words(60, i), "en", "large") for i in range(250)] + [(i, junk(), "en", "small") for i in range(250, 280)]
    rows += [(280, junk(), "xx", "rare"), (281, words(60, 281), "en", "rare")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules(spark, table).where("kept").collect()}
    assert kept == {*range(250), 281}


def test_repeated_passages_count_in_large_tables(spark):
    passage, rng = words(60, 11), random.Random(12)
    kinds = words(5000, 13).split()
    others = [" ".join(rng.choices(kinds, k=3000)) for _ in range(300)]
    gains = []
    for texts in ([passage] * 50 + others[:5], [passage] * 50 + others):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = score_texts(table).where("doc_id < 50 and held_out").collect()
        gains.append(min((r["score"] - r["base_score"]) / r["n_tokens"] for r in rows))
    assert min(gains) > 1


def test_near_duplicates_form_classes(spark, documents):
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(documents).collect()}
    assert got[4] == got[5] == got[6] == (4, 2)
    assert all(got[i] == (i, 0) for i in got if i not in (4, 5, 6))
    depth = matched_depth(0.8, 0.9999)
    assert 1 - (1 - 0.8**depth) ** 32 >= 0.9999 > 1 - (1 - 0.8 ** (depth + 1)) ** 32


def test_components_of_a_long_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 180)] + [(7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(Workspace(spark, "chain"), links).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 180)}


def test_codec_equals_the_library():
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = ForcedBoundaryCodec(file.read())
    library, rng = Tokenizer.from_file(VOCABULARY), random.Random(5)
    parts = ["a", " ", "  ", "\n", " ", "　", "'s", "'ll", "é", "12", "$$", "<|endoftext|>", "日", " the", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [words(5000, 9)]
    for text, ids, own in zip(texts, library.encode_batch(texts, add_special_tokens=False), codec.encode(pa.array(texts))):
        assert np.frombuffer(own, "<u4").tolist() == ids.ids
        assert codec.decode(own) == text


def test_codec_equals_the_library_on_very_long_runs():
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = ForcedBoundaryCodec(file.read())
    library, rng = Tokenizer.from_file(VOCABULARY), random.Random(6)
    mixed = "".join(rng.choices([" ", "\n", "\t", "\u3000", "\xa0"], k=30_000))
    texts = ["<|endoftext|>" * 5000, "a <|endoftext|> " * 3000, " " * 2_000_000, "x" + "\n" * 2_000_000 + "y", "".join(rng.choices("etaoin", k=2_000_000)),
             mixed, f"a{mixed}b{mixed} c", f"{mixed}<|endoftext|>{mixed}"]
    for text, own in zip(texts, codec.encode(pa.array(texts))):
        assert np.frombuffer(own, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(own) == text


def test_packing_is_gapless_and_complete(spark, documents):
    rows = pack_documents(documents, VOCABULARY).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 1024
    assert set(rows["doc_id"]) == set(range(11)) and rows[rows["piece"] > 0]["length"].eq(1024).all()
    assert pack_documents(documents.limit(0), VOCABULARY).count() == 0


@pytest.fixture(params=["one strip", "many strips"])
def strips(request, spark, monkeypatch):
    if request.param == "many strips":
        monkeypatch.setattr(topk, "BLOCK", 1)
        monkeypatch.setattr(topk, "STRIP_BYTES", 8 * 6 * 10)
        monkeypatch.setattr(topk, "LANE_BLOCKS", 1)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_top_products_equal_brute_force(spark, strips):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(200)]
    odd = [(210, None), (201, [1.0, None]), (220, [float("nan")] * 6), (203, rows[0][1])]
    got = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0)
    valid = rows + odd[3:]
    m = np.floor(np.array([v for _, v in valid], np.float32).astype(float) * 256).astype(int)
    ids, expected = [i for i, _ in valid], []
    for q in range(0, 200, 10):
        best = sorted((-int(m[q] @ m[j]), ids[j]) for j in range(len(ids)) if j != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_aliases_share_verdicts(spark):
    pages = spark.createDataFrame([
        (1, "http://a.bad.test/x", ""), (2, "http://one.test/", '<link rel="canonical" href="http://a.bad.test/x">'),
        (3, "http://two.test/", None), (4, "http://good.test/ok/", ""), (5, None, ""), (6, "HTTP://B.BAD.test/", "")], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://two.test/", "http://good.test/ok/"), ("http://two.test/", "http://a.bad.test/x")], "a string, b string")
    rules = [("block", "bad.test/"), ("allow", "good.test/ok/")]
    verdicts = lambda links: [r["verdict"] for r in judge_pages(pages, links, rules).orderBy("page_id").collect()]
    assert verdicts(redirects) == ["block", "allow", "allow", "allow", "allow", "block"]
    assert verdicts(redirects.limit(0)) == ["block", "block", "allow", "allow", "allow", "block"]


def test_archives_store_copies_as_revisits(spark):
    long = "é WARC/1.1\r\n" * 200
    pages = spark.createDataFrame([(1, "http://a/\r\n", long), (2, None, long), (3, "u", "s"), (4, "u", "s"), (5, "u", None)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in archive_pages(spark, pages).collect()}
    assert [got[i]["record_type"] for i in range(1, 6)] == ["revisit"] + ["response"] * 4
    assert got[1]["refers_to"] == 2 and got[1]["payload_bytes"] == got[2]["payload_bytes"] == len(long.encode())
    assert got[1]["payload_digest"] == got[2]["payload_digest"] and got[5]["payload_bytes"] == 0


def test_archive_files_are_bounded_by_bytes(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "é" * (5000 if i == 7 else 10 * i)) for i in range(60)], "page_id long, url string, html string")
    path = Workspace(spark, "bounded").path()
    write_archives(pages.coalesce(1), path, file_bytes=4000)
    sizes = [r["length"] for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert sum(n > 4000 for n in sizes) == 1 and 15 < len(sizes) < 40
    rows = read_archives(spark, path)
    assert {r["record_id"]: bytes(r["payload"]).decode() for r in rows.collect()} == {f"urn:page:{r['page_id']}": r["html"] for r in pages.collect()}
    write_archives(pages.limit(0), path + "-empty")
    assert read_archives(spark, path + "-empty").count() == 0


def test_reader_recovers_records_behind_damage():
    record = lambda n: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n" % n
    wrong = record(2).replace(b"Length: 4", b"Length: 60")
    plain = list(salvage(record(1) + wrong + b"junk" + record(3)))
    assert [r.get("record_id") for r in plain] == ["urn:1", None, "urn:3"]
    assert plain[1]["gap_bytes"] == len(wrong) + 4
    member = bytearray(gzip.compress(record(2)))
    member[20] ^= 0xFF
    zipped = list(salvage(gzip.compress(record(1)) + bytes(member) + gzip.compress(record(3))))
    assert [r.get("record_id") for r in zipped] == ["urn:1", None, "urn:3"] and zipped[1]["gap_bytes"] == len(member)
