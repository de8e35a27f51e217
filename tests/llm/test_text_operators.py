"""The text operators against plain Python readings of what they compute, on small made-up rows:
null, empty and long texts, repeated rows, repeated and null ids, and clashing column names."""

import collections
import hashlib
import pathlib
import pickle
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shredline.llm.byte_pairs import WordIds, decoded, encode_documents, frequent_words
from shredline.llm.exact_dedup import copy_groups, drop_copies
from shredline.llm.fingerprints import fingerprint_difference, follow_documents
from shredline.llm.fit_packing import pack_best_fit
from shredline.llm.private_data import all_spans, listed, mask_private, private_spans
from shredline.llm.quality import keep_good, quality_score, train_quality
from shredline.llm.site_lines import drop_site_lines
from shredline.llm.tier_packing import pack_tiers
from shredline.llm.token_counts import length_histogram, limit_totals
from shredline.llm.tokens import PATTERN, rank_file, read_ranks
from shredline.llm.words import chunks

SCHEMA = "doc_id long, text string, kept string, id long"


def words(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice("alpha beta gamma delta river stone cloud paper light Ünder don't 42 x,y".split()) for _ in range(n))


LONG = words(1, 9000)
ROWS = [
    (1, "The same Text", "a", 0), (2, "the same text", "b", 0), (2, "the same text", "b", 0), (None, "THE SAME TEXT", None, None),
    (3, None, "c", 0), (4, "", "c", 0), (5, "  \n\t ", "c", 0), (6, "one two  three \n four", "c", 0),
    (7, LONG, "c", 0), (8, LONG + " and a bit more", "c", 0), (9, words(2, 60), "c", 0), (9, words(2, 60), "c", 0),
    (10, words(2, 58) + " changed end", "c", 0), (11, "Ä" * 3000, "c", 0), (12, "a" * 2000, "c", 0), (None, None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={}).encode_ordinary


def lowered(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def test_exact_copies(docs, nothing):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[hashlib.sha256(lowered(text).encode()).hexdigest()].append(doc_id)
    for cells in (1 << 20, 8):  # with 8 cells nearly every text is compared
        got = copy_groups(docs, filter_cells=cells).collect()
        assert len(got) == len(ROWS)
        for sha, ids in groups.items():
            rows = [r for r in got if r.text_sha256 == sha]
            top = max((i for i in ids if i is not None), default=None)
            assert {(r.keep_id, r.group_size) for r in rows} == {(top, len(ids))}
            assert [r.doc_id for r in rows if r.kept] == [top]
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert copy_groups(nothing).count() == 0


def test_encoding(docs, nothing, encode):
    coded = encode_documents(docs, most=5)
    got = collections.Counter((r.doc_id, bytes(r.token_ids), bytes(r.back)) for r in coded.withColumn(
        "back", decoded(coded.token_ids)).collect())
    assert got == collections.Counter(
        (d, np.array(encode(t or ""), "<u4").tobytes(), (t or "").encode()) for d, t, *_ in ROWS)
    assert encode_documents(nothing).count() == 0


def test_words_in_punctuation_count_for_the_word_itself(spark, encode):
    rows = [(1, "a stone, b"), (2, "c stone; d"), (3, "e (stone). f"), (4, "g stone!\nstone")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {" stone", "stone"} <= {row.word for row in frequent_words(texts.select("text"), 100).collect()}
    for most in (0, 100):
        ids = {row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in encode_documents(texts, most=most).collect()}
        assert ids == {doc_id: encode(text) for doc_id, text in rows}


def test_words_encoded_ahead_stay_packed_until_a_worker_reads_them():
    words = [f" word{i}" for i in range(20_000)]
    rows = pa.table({"word": words, "ids": [[i, 7] if i % 2 else [i] for i in range(20_000)]})
    tracemalloc.start()
    packed = WordIds(rows)
    assert tracemalloc.get_traced_memory()[1] < 1_000_000  # a dictionary of them takes more than 3 MB
    tracemalloc.stop()
    table = pickle.loads(pickle.dumps(packed))
    assert table == {w: np.array([i, 7] if i % 2 else [i], "<u4").tobytes() for i, w in enumerate(words)}
    assert pickle.loads(pickle.dumps(WordIds(rows.slice(0, 0)))) == {}


def test_tier_packing(docs, nothing, encode):
    pieces = pack_tiers(docs.coalesce(1), tiers=(64, 32, 16), step_tokens=256, pool_tokens=500).collect()
    assert sum(r.length for r in pieces) == sum(len(encode(t or "")) + 1 for _, t, *_ in ROWS)
    sequences = collections.defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append(r)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == members[0].sequence_length <= 64 and at & (at - 1) == 0
    whole = sorted((r for r in pieces if r.doc_id == 7), key=lambda r: r.start)
    assert b"".join(bytes(r.token_ids) for r in whole) == np.array([*encode(LONG), 0], "<u4").tobytes()
    assert pack_tiers(nothing).count() == 0


def test_best_fit_packing(docs, nothing, encode):
    found = collections.Counter()
    for r in pack_best_fit(docs, context=128).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == 128 and r.cu_seqlens[-1] == r.n_tokens and not ids[r.n_tokens:].any()
        for s, a, b in zip(r.segments, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert positions[a:b].tolist() == list(range(s.length))
            found[s.doc_id, s.start, tuple(ids[a:b].tolist())] += 1
    expected = collections.Counter()
    for d, t, *_ in ROWS:
        ids = encode(t or "")
        expected.update((d, s, tuple(ids[s:s + 128])) for s in range(0, len(ids), 128))
    assert found == expected and pack_best_fit(nothing).count() == 0


def test_context_limits(docs, nothing, encode):
    lengths = [len(encode(t or "")) for _, t, *_ in ROWS]
    rows = limit_totals(length_histogram(docs)).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert (r.docs_longer, r.tokens_total) == (sum(n > r.n_tokens for n in lengths), sum(lengths))
    assert limit_totals(length_histogram(nothing)).count() == 0


def test_fingerprints(docs, nothing, spark):
    rows = [(i, words(i, 10 * i)) for i in range(40)] + [(40, None), (41, words(39, 390))]
    got = {r.doc_id: r for r in follow_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = [t or "" for _, t in rows]
    for i, text in enumerate(texts):
        n = len(text) // 4
        edited = text[:len(text) - n] + texts[(i + 1) % len(texts)][:n]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[39].fingerprint == got[41].fingerprint and got[30].near_edited > 0.6 > got[30].near_next
    assert fingerprint_difference(got[39].fingerprint, got[41].fingerprint) == {}
    assert follow_documents(docs).count() == len(ROWS) and follow_documents(nothing).count() == 0


# All personal data here is made up for the test.
def test_private_data(spark, docs, nothing):
    rows = [(i, f"Hello there, please call me +1 (415) 555-{i:04d} today") for i in range(30)]
    rows += [(100, "please call me 415-555-9999 today"), (101, "there were 415-555-9999 of them"), (102, None),
             (103, "é a@b.co_x@y.zz, 10.0.0.300 10.0.0.1.5, 4111 1111 1111 1111 and 4111 1111 1111 1112")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: r for r in private_spans(made).collect()}
    assert [(s.kind, s.value) for s in got[100].added] == [("phone", "415-555-9999")] and not got[101].added
    assert [(s.kind, s.start, s.value) for s in got[103].base] == [
        ("email", 2, "a@b.co"), ("email", 8, "_x@y.zz"), ("ip", 28, "10.0.0.1"), ("card", 40, "4111 1111 1111 1111")]
    masked = {r.doc_id: r.text for r in mask_private(made).collect()}
    assert masked[100] == "please call me [PHONE] today" and masked[102] is None and masked[101] == rows[31][1]
    assert mask_private(docs).count() == len(ROWS) and mask_private(nothing).count() == 0


# All personal data here is made up for the test.
def test_private_numbers_with_spaces(spark):
    rows = [(i, f"Hello there, please call me +1 (415) 555-{i:04d} today") for i in range(60)]
    numbers = ["(415) 555-9999", "415 555 9999", "1-800-555 9999", "(0)30 / 555 99 99", "415.555.9999", "555-9999"]
    rows += [(100 + i, f"please call me {n}, not 12 34") for i, n in enumerate(numbers)]
    rows += [(200, "please call me 415-555-9999 12 times"), (201, "please call me 415 555 9999. 12 came"),
             (202, "please call me 415 555 9999 10.0.0.1"), (203, "there were (415) 555-9999 of them")]
    masked = {r.doc_id: r.text for r in mask_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [masked[100 + i] for i in range(len(numbers))] == ["please call me [PHONE], not 12 34"] * len(numbers)
    assert [masked[i] for i in range(200, 204)] == [
        "please call me [PHONE] 12 times", "please call me [PHONE]. 12 came", "please call me [PHONE] [IP]", rows[-1][1]]


# All personal data here is made up for the test.
def test_private_data_behind_labels(spark):
    rows = [(i, f"Name{i} Phone: +1 (415) 555-{i:04d}\nFax: +1 (415) 556-{i:04d}") for i in range(30)]
    rows += [(100, "Smith Phone: 415 555 9999"), (101, "Phone: (415) 555-9999 Fax: 415-555-9998"), (102, "415-555-9999"),
             (103, "Phone: a@b.example Fax: 555-9998"), (104, "Order: 415-555-9999")]
    masked = {r.doc_id: r.text for r in mask_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [masked[i] for i in range(100, 105)] == [
        "Smith Phone: [PHONE]", "Phone: [PHONE] Fax: [PHONE]", rows[32][1], "Phone: [EMAIL] Fax: [PHONE]", rows[34][1]]


def test_site_lines(spark):
    rows = [(i, f"https://WWW.site.example:80/p{i}", f"<nav>Home</nav><p>Text {i}</p><script>x</script>") for i in range(20)]
    rows += [(100, "http://other.example", "<p>Home</p>"), (101, None, None), (None, "x", "plain\nHome")]
    got = {r.page_id: r for r in drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[3].host, got[3].text, got[3].n_dropped) == ("site.example", "Text 3", 1)
    assert got[100].text == "Home" and got[101].text == "" and got[None].text == "plain\nHome"


def test_lines_of_small_sites(spark):
    rows = [(i, f"http://small.example/{i}", f"<p>Text {i}</p><footer>Imprint</footer>") for i in range(4)]
    rows += [(10, "http://one.example/", "<p>Only page</p>")] * 2
    got = sorted((r.page_id, r.text) for r in drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert got == [(i, f"Text {i}") for i in range(4)] + [(10, "Only page")] * 2


def test_pages_fetched_again(spark):
    """One URL under two ids, changed and unchanged, and one page under two URLs lose nothing."""
    rows = [(1, "http://a.example/x", "<p>One</p><p>Two</p>"), (2, "http://a.example/x", "<p>One</p><p>Two</p>"),
            (3, "http://b.example/x", "<p>One</p><p>Two</p>"), (4, "http://b.example/x", "<p>One</p><p>New</p>"),
            (5, "http://c.example/x", "<p>One</p><p>Two</p>"), (6, "http://c.example/y", "<p>One</p><p>Two</p>")]
    got = {r.page_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "One\nNew" if i == 4 else "One\nTwo" for i in range(1, 7)}


def test_site_lines_against_plain_counts(spark):
    rnd = random.Random(4)
    rows = [(i, f"http://h{rnd.randrange(6)}.example/{rnd.randrange(40)}", "\n".join(f"line {int(rnd.expovariate(0.3))}" for _ in range(4)))
            for i in range(150)]
    hosts = collections.defaultdict(lambda: collections.defaultdict(set))
    for _, url, text in rows:
        hosts[url.split("/")[2]][url].add(text)
    got = {r.page_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, url, text in rows:
        urls, kept = hosts[url.split("/")[2]], []
        for line in text.split("\n"):
            having = [(u, t) for u, texts in urls.items() for t in texts if line in t.split("\n")]
            pages = len({u for u, _ in having})
            if not (pages > 1 and len({t for _, t in having}) > 1 and pages > 0.2 * len(urls)):
                kept.append(line)
        assert got[i] == "\n".join(kept)


# All personal data here is made up for the test.
def test_spans_in_order_of_place_and_kind(spark):
    row = private_spans(spark.createDataFrame([(1, "10.0.0.1@host.example")], "doc_id long, text string")).select(
        listed("base").alias("base"), all_spans().alias("every")).withColumn("every", listed("every")).first()
    assert row.base == row.every == "email:0:21,ip:0:8"


def test_text_of_very_many_numbers(spark):
    """Time grows with the length, not with its square."""
    text = " ".join(str(1_000_000 + i) for i in range(60_000)) + " a@b.example"
    started = time.monotonic()
    row = private_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, s.start) for s in row.base] == [("email", len(text) - 11)]
    assert time.monotonic() - started < 90


def test_long_words_hash_alike_wherever_they_stand():
    long = "AbC" * 200_000
    (_, _, alone), = chunks(pa.array([long]))
    (_, _, within), = chunks(pa.array(["x y " * 70_000 + long.lower() + " z"]))
    assert alone.word_hashes()[0] in within.word_hashes()
    assert len(np.unique(within.word_hashes())) == 4


def test_quality(spark, docs, nothing):
    good = [(i, words(i, 80) + ".") for i in range(0, 600, 2)]
    bad = [(i, "spam " * 60 + str(i)) for i in range(1, 600, 2)]
    made = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in keep_good(made, labels).collect()}
    assert kept == {i for i, _ in good}
    untrained = train_quality(made, labels.limit(0))
    scores = [r[0] for r in docs.select(quality_score(docs.text, untrained)).collect()]
    assert scores == pytest.approx([0.5] * len(ROWS)) and nothing.select(quality_score(nothing.text, untrained)).count() == 0
