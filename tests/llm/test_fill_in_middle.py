"""Fill-in-the-middle texts: cuts against a plain loop over code points, and exact rebuilding. All texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from streamlens.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "ab", "the <S> mark", "P>starts like a mark<", "line\nbreak\r\n\x00end", "日本語 😀 é text", "x" * 5000]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_moved_and_rebuilt(spark):
    texts = dict(enumerate(TEXTS * 25))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, form string")
    rows = fim.fill_in_middle(docs).withColumn("again", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.again == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "same text"), (3, "same text"), (None, "no id")], "doc_id long, text string")
    rows = fim.fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({r.output for r in rows if r.doc_id == 3}) == 1
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 9, 10, 11, 25])
def test_long_texts_take_several_matches(monkeypatch, size):
    monkeypatch.setattr(fim, "MATCH_CHARS", 10)
    assert fim.unit_ends("é" * size) == list(range(1, size + 1))
