"""The corpus operators on small rows, against plain versions of the same rules. All texts, pages
and labels are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpiworks.llm import (byte_bpe, contamination, html_wrappers, language, quality, similar_sets, suffixes, toxicity,
                          url_templates, warc)
from kpiworks.llm.storage import new_folder

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "mé") for b in ("r", "st", "nga", "lo", "ß", "x", "tte")]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    shared = prose(1, 60)
    changed = shared.split()
    changed[30] = "other"
    texts = [None, "", " \n\t", "one", "one", "One two", prose(2, 400), prose(3, 40) + "\n" + shared, shared, shared,
             " ".join(changed), shared + " " + prose(4, 50), "é" * 300, "#" * 130, prose(2, 400)[:1500], prose(9, 5000)]
    rows = [(i * 3, t, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n string")


def by_key(df, *columns):
    return {r[0]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages_are_cut_once_seen(documents):
    seen, expected = set(), {}
    for r in sorted(documents.collect()):
        raw = (r.text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        expected[r.doc_id] = (bytes(b for b, g in zip(raw, gone) if not g), sum(gone))
    found = by_key(suffixes.remove_repeats(documents), "kept", "n_removed")
    assert {k: (bytes(a), b) for k, (a, b) in found.items()} == expected


def test_whole_characters_stay(documents):
    kept = by_key(suffixes.remove_repeats(documents, characters=True), "kept")
    assert all(bytes(k).decode() is not None for k, in kept.values())


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_near_duplicates_equal_brute_force(documents, size, percent):
    sets = {}
    for r in documents.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    label = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = min(label[a], label[b])
    found = by_key(similar_sets.near_duplicates(documents, size, percent), "n_shingles", "component_id")
    assert found == {k: (len(sets[k]), label[k]) for k in sets}


def test_near_duplicates_with_odd_keys(spark):
    text = prose(7, 80)
    rows = [(None, text), (4, text), (4, prose(8, 80)), (6, text + " more"), (None, prose(8, 80) + " more"), (9, None)]
    docs = spark.createDataFrame(rows, "key bigint, first string")
    found = similar_sets.near_duplicates(docs, key="key", text="first").collect()
    assert sorted((r[0] or 0, r[2]) for r in found) == [(0, 4), (0, 4), (4, 4), (4, 4), (6, 4), (9, 9)]
    assert similar_sets.near_duplicates(docs.limit(0), key="key", text="first").count() == 0


def test_encoding_round_trip_and_ranks():
    letters = {bytes([b]): b for b in range(256)}
    coder = byte_bpe.BytePairs(letters | {b"ab": 256, b"bc": 257, b"abc": 258, b"aa": 259})
    assert [list(p[::4]) for p in coder.encode(["abc", "aaa", ""])] == [[2], [3, 97], []]
    assert coder.fold([b"abcab"])[0] == coder.fold_long(b"abcab")
    for text in ("é\x1c  x'll 12\n\n", "a" * 500, "　 z"):
        assert coder.decode(next(coder.encode([text]))) == text.encode()


def test_encoding_matches_a_public_tokenizer(documents):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a vocabulary")
    ranks = byte_bpe.multilingual_ranks()
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = by_key(byte_bpe.encode_documents(documents, ranks, ids=True), "ids", "decoded_sha256")
    for r in documents.collect():
        text = r.text or ""
        assert found[r.doc_id] == (public.encode_ordinary(text), hashlib.sha256(text.encode()).hexdigest())


def test_contamination(spark):
    item = prose(5, 20)
    docs = spark.createDataFrame([(1, "x " + item.upper().replace("É", "é").replace("SS", "ß") + " y"), (2, prose(6, 30)), (3, None), (4, "short one"),
                                  (5, " ".join(item.split()[:12])), (6, " ".join(item.split()[3:16]))], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", item), ("b", "Short, one"), ("c", None), ("c", "")], "item_id string, text string")
    found = by_key(contamination.find_contamination(docs, items, slop=3), "items", "n_hit", "contaminated")
    assert found[2] == found[3] == found[5] == ([], 0, False)
    assert found[4] == (["b"], 2, True) and found[6] == (["a"], 13, True)


def test_toxic_grammar(spark):
    assert toxicity.clause_outputs("oNIoRoI") == ["In", "Ir"] and toxicity.clause_outputs("ToH") == ["Ht"]
    rows = [(i, prose(i, 30) + (" zorbling you" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    sample = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    grammar = toxicity.learn_grammar(sample)
    new = spark.createDataFrame([(1, "a zorbling thing"), (2, prose(999, 50)), (3, None), (4, "")], "doc_id bigint, text string")
    assert by_key(toxicity.score_toxicity(new, grammar), "predicted") == {1: (1,), 2: (0,), 3: (0,), 4: (0,)}


def test_toxic_share_survives_sampling(spark, monkeypatch):
    # Made-up texts: a tenth is toxic, and a part of either kind has the insult.
    rows = [(i, prose(i, 30) + (" zorbling you" if i % 10 == 0 and i % 40 or i % 100 == 1 else ""), int(i % 10 == 0))
            for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLED_TOXIC", 60)
    monkeypatch.setattr(toxicity, "SAMPLED_OTHER", 120)
    grammar = toxicity.grammar_from_tables(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    score = toxicity.score_toxicity(docs, grammar).agg(F.avg("score")).first()[0]
    assert 0.07 < score < 0.13


def test_languages(spark):
    rows = [(i, " ".join(random.Random(i).choice(w) for _ in range(40)), name)
            for i in range(60) for name, w in (("x", ["the", "then", "that"]), ("y", ["oui", "eau", "aux"]))]
    models = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    docs = spark.createDataFrame([(1, "THAT then"), (2, "eau"), (3, None), (4, "12 !")], "doc_id bigint, text string")
    assert by_key(language.identify(docs, models), "lang_pred") == {1: ("x",), 2: ("y",), 3: ("und",), 4: ("und",)}
    assert by_key(language.identify(docs, None), "lang_pred")[1] == ("und",)


def test_languages_keep_rare_runs_and_whole_texts(spark):
    # Made-up texts of random letters: nearly every run of four is a different one.
    rnd = random.Random(5)
    texts = ["\u4e00" * 3000 + "".join(chr(rnd.randrange(0x4e00, 0x9000)) for _ in range(45_000)) for _ in range(10)]
    models = language.learn_languages(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                                            "doc_id bigint, text string, lang string"))
    spaced = [f" {t} " for t in texts]
    assert len(models.grams) == len({t[i:i + 4] for t in spaced for i in range(len(t) - 3)}) > 400_000
    entropies, _ = models.entropies(pa.array(texts))
    assert models.unlike == pytest.approx(np.quantile(entropies[:, 0], 0.999) * 1.1)


def test_languages_are_calibrated_on_all_texts(spark):
    rows = [(i, "the then that" if i % 300 else "oui eau aux " + "x" * (i // 300), "x") for i in range(1, 2701)]
    models = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    entropies, _ = models.entropies(pa.array([text for _, text, _ in rows]))
    assert models.unlike == pytest.approx(np.quantile(entropies[:, 0], 0.999) * 1.1)


def test_quality(documents, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    found = by_key(quality.judge_quality(documents, labels), "n_words", "base_failed", "kept")
    assert found[0] == (0, True, False) and found[18] == (400, False, True)


def test_urls(spark):
    urls = ["http://A.org/en/12?x", "https://www.example.org/es/1", "x", None, "http://b.com/de/", "http://b.com", "http://a.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = by_key(url_templates.judge_urls(pages), "host", "path", "rule", "verdict")
    assert found[0] == ("a.org", "/en/12", "org/", "allow") and found[1][2:] == ("example.org/es/", "block")
    assert found[2][:3] == found[3][:3] == ("", "", None) and found[4][3] == "block" and found[6][:3] == ("a.org", "", None)


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>ok?</div>"
            "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four<script>var x='</p>'</script></article>"
            "<div id=comments><p>first!</p></div><footer>f</footer>")
    pages = spark.createDataFrame([(1, "http://a.b/c", page), (2, None, None), (3, "http://a.b/d", "plain")],
                                  "page_id bigint, url string, html string")
    assert by_key(html_wrappers.extract_text(pages), "text") == {1: ("A & B\n\none two three\n\nfour",), 2: ("",), 3: ("plain",)}


def test_page_text_keeps_blocks_that_only_begin_alike(spark):
    head = "Minutes of the meeting. " * 10
    rows = [(i, "http://a.b/c", f"<body><pre>{head}{i}</pre>") for i in range(6)]
    rows += [(i, "http://c.d/e", "<body><h1>Title</h1><pre>text</pre>") for i in range(6, 12)]
    found = by_key(html_wrappers.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "text")
    assert found == {i: (f"{head}{i}",) if i < 6 else ("Title\n\ntext",) for i in range(12)}


def test_page_text_leaves_out_repeated_notices_in_articles(spark):
    rows = [(i, "http://a.b/c", f"<article><div>Read our paper</div><p>text {i}</p></article>") for i in range(6)]
    found = by_key(html_wrappers.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "text")
    assert found == {i: (f"text {i}",) for i in range(6)}


@pytest.mark.parametrize("page,text", [
    ('<div class="overflow-hidden"><p>one</p></div>', "one"), ('<div class="layout has-sidebar"><p>one</p></div>', "one"),
    ('<article><p>one</p><section id="related-work"><p>two</p></section></article>', "one\n\ntwo"),
    ('<article><p title="a>one</p><p>two</p></article>', "one\n\ntwo"), ('<article><p>one</p><p hidden>two</p></article>', "one"),
    ('<article><p>one</p><div style="display: none">two</div><div aria-hidden="false">three</div></article>', "one\n\nthree")])
def test_page_text_with_misleading_attributes(spark, page, text):
    pages = spark.createDataFrame([(1, "http://a.b/c", page)], "page_id bigint, url string, html string")
    assert by_key(html_wrappers.extract_text(pages), "text") == {1: (text,)}


@pytest.mark.parametrize("pages", [4, 6])
def test_page_text_keeps_headings_that_all_pages_have(spark, pages):
    rows = [(i, "http://a.b/c", f"<article><h1>Weekly report</h1><p>text {i}</p></article>") for i in range(pages)]
    found = by_key(html_wrappers.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "text")
    assert found == {i: (f"Weekly report\n\ntext {i}",) for i in range(pages)}


def test_urls_of_hosts_without_labels_are_allowed(spark):
    urls = [f"http://a.com/de/{i}" for i in range(20)] + ["http://b.net/x", None]
    found = by_key(url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")), "verdict")
    assert found[0] == ("block",) and found[20] == found[21] == ("allow",)


def test_archives(spark):
    pages = spark.createDataFrame([(1, "http://a/\r\nX: y", "z" * 1000), (2, None, "z" * 1000), (3, "u", None), (4, "u", "é")],
                                  "page_id bigint, url string, html string")
    path = new_folder(spark, "archives")
    warc.write_archive(warc.with_revisits(pages), path)
    rows = warc.read_archive(spark, path)
    assert rows.filter(F.col("record_type") == "revisit").select("record_id", "refers_to", "payload").collect() == [
        ("<urn:page:1>", "<urn:page:2>", None)]
    assert {bytes(r[0]) for r in rows.filter("payload is not null").select("payload").collect()} == {b"z" * 1000, b"", "é".encode()}
    assert warc.read_archive(spark, path, payload=False).filter("payload is not null").count() == 0
