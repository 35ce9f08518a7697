"""Corpus operators against brute-force versions, round trips and held-out labels, with odd rows.

All texts are made up; the credentials and personal data in them are invented for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm import (bitplanes, components, edits, fingerprints, jaccard_join, mixing, packing, personal_data,
                            quality, secret_scan, token_ids, topk_search,
                            vector_arrays, warc)

DOCS = "doc_id long, text string, source string, size string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "ur") for b in ("sa", "dir", "pon", "ek", "wu", "jal")]


def words(seed, n):
    return [random.Random(seed * 1000 + i).choice(WORDS) + str(random.Random(seed + i).randrange(50)) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, long, repeated and near-copied texts, a null source and a clashing column."""
    base = words(1, 200)
    near = base[:]
    near[100] = "changed"
    texts = [None, "", " \n\t ", "one two", "one  two", "One two.", " ".join(base), " ".join(near), " ".join(base),
             " ".join(words(2, 4000)), "it's a <|endoftext|> test\n\n of é ½ x²", *(" ".join(words(i, 30)) for i in range(3, 12))]
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], "clash") for i, t in enumerate(texts)], DOCS).cache()


def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_mix_reaches_targets(spark, docs):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * r.repeats for r in own)
        assert target <= 3 * own[0].source_size + 1e-6 and max(r.repeats for r in own) <= 3
        assert abs(taken - target) <= max(r["size"] for r in own)
    assert mixing.mixed_corpus(docs).count() == sum(r.repeats for r in rows)
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_empty_documents_are_taken_no_more_often_than_others(spark):
    """The weights ask for far more of the small source than three times its words."""
    rows = [(i, "one two" if i % 2 else "", "a") for i in range(40)] + [(i, "word " * 500, "b") for i in range(100, 120)]
    assert max(r.repeats for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()) == 3


def test_token_files_round_trip(spark, docs, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    bitplanes.write_token_files(docs, path, 1, str(tmp_path / "ids"))
    got = {r.doc_id: r for r in bitplanes.read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[row.doc_id].ids, "<u4").tolist() == ids
        assert (got[row.doc_id].start, got[row.doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_with_added_tokens_get_the_tokenizers_ids(name):
    plain, draw = Tokenizer.from_file(tokenizer(name)), random.Random(6)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|endoftext", "|>", " ", "  ", "\n", "a", "Mill", "it's", "é", "42", ".", "'"]
    texts = ["a <|endoftext|> b", *("".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(3000))]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in token_ids.TextEncoder(tokenizer(name)).encode(pa.array(texts))]
    for text, ids in zip(texts, got):
        assert ids == plain.encode(text, add_special_tokens=False).ids, text


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (300, 8)).astype(float)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (900, None), (920, [1.0, None]), (940, [float("nan")])], "vec_id long, e array<double>")
    frame = frame.select("vec_id", vector_arrays.quantized(F.transform("e", lambda x: x / 64)).alias("vector"))
    got = topk_search.top_k(frame, F.col("vec_id") % 20 == 0, 5).collect()
    want = set()
    for q in range(0, 300, 20):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:5]
        want |= {(q, rank, i, int(vectors[i] @ vectors[q])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want


def test_best_rows_are_whole_when_the_querys_id_repeats():
    scores, ids = np.array([[9, 9, 9, 5, 4, 3]]), np.array([1, 1, 1, 2, 3, 4])
    (found, score), = topk_search._best(scores, ids, np.array([1]), 2)
    assert (found.tolist(), score.tolist()) == ([2, 3], [5, 4])


def test_warc_round_trip_with_magic_in_payload(spark, tmp_path):
    trap = "x" * 300 + warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" + "y" * 50
    pages = [(i, f"http://h/{i}", f"<p>{i}</p>" * (i % 40)) for i in range(60)] + [
        (100, None, trap), (101, "u", trap), (102, "u", None), (103, "u", ""), (104, "a b\n", "é" * 70)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), str(tmp_path / "w"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(got) == sorted(p for p, _, _ in pages)
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert (got[101].record_type, got[101].refers_to, got[100].record_type) == ("revisit", 100, "response")


def test_packing_fills_sequences(spark, docs):
    rows = packing.packed_digest(docs, tokenizer("byte_bpe_50k.json"), 0, length=64).collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64 and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    sizes = np.random.default_rng(5).integers(1, 60, 2000)
    bins = packing.pack_lengths(sizes, 64)
    assert sorted(i for b in bins for i in b) == list(range(2000)) and len(bins) <= 1.02 * -(-sizes.sum() // 64)
    # Two sequences suffice, but only if the two fuller ones exchange pieces first.
    assert len(packing.pack_lengths(np.array([5, 4, 4, 3, 2, 2]), 10)) == 2


def test_packed_digest_describes_each_piece(spark, docs):
    path = tokenizer("byte_bpe_50k.json")
    plain, pieces = Tokenizer.from_file(path), {}
    for row in packing.packed_digest(docs.withColumn("sequence_id", F.lit(1)), path, 0, length=64).collect():
        pieces.setdefault(row.doc_id, {})[row.piece] = row
    for row in docs.collect():
        ids, at = [*plain.encode(row.text or "", add_special_tokens=False).ids, 0], 0
        for number, piece in sorted(pieces[row.doc_id].items()):
            part = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert (piece.start, piece.ids_crc32) == (at, zlib.crc32(part)) and (number == 0 or piece.length == 64)
            at += piece.length
        assert at == len(ids)


def test_packing_replaces_earlier_sequences(spark):
    rows = spark.createDataFrame([(1, 0, 5, 77), (2, 0, 5, 77)], "doc_id long, piece int, length long, sequence_id long")
    assert len({r.sequence_id for r in packing.pack_pieces(rows, 10).collect()} - {77}) == 1


def test_secrets_are_masked_and_numbers_stay(spark):
    key = "AKIA" + "Q7R2M9X4" * 2
    rows = [(i, f"the mill password=9f{i:02d}c0ffee12345678 runs by order 45241322646528{i:02d} today {key}") for i in range(40)]
    frame = spark.createDataFrame([*rows, (90, None), (91, ""), (92, "nothing here")], "doc_id long, text string")
    found = secret_scan.find_candidates(frame)
    judged = secret_scan.judge(found, secret_scan.train_forest(secret_scan.certain_labels(found)))
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame, judged).collect()}
    assert len(masked) == 43 and masked[90] is None and masked[92] == "nothing here"
    assert masked[7] == "the mill password=[secret] runs by order 4524132264652807 today [secret]"


def masked_texts(frame):
    found = secret_scan.find_candidates(frame)
    judged = secret_scan.judge(found, secret_scan.train_forest(secret_scan.certain_labels(found)))
    return {r.doc_id: r.text for r in secret_scan.mask_secrets(frame, judged).collect()}


def test_rare_secrets_among_many_numbers_are_masked(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAIN_FINDINGS", 40)
    rows = [(i, f"the mill runs by order 4524132264{i:06d} today") for i in range(2000)]
    rows += [(i, f"the mill password=9f{i}c0ffee12345678 runs") for i in range(5000, 5003)]  # made-up passwords
    masked = masked_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert masked == dict(rows[:2000]) | {i: "the mill password=[secret] runs" for i in range(5000, 5003)}


def test_labels_of_one_class_do_not_decide_for_all(spark):
    secret = (1, "the mill password=9f01c0ffee12345678 runs")  # a made-up password
    file = (2, "see notes/2024/may-mill_07 for more")
    assert masked_texts(spark.createDataFrame([secret, file], "doc_id long, text string")) == {
        1: "the mill password=[secret] runs", 2: file[1]}
    assert masked_texts(spark.createDataFrame([file], "doc_id long, text string")) == dict([file])


def test_short_quoted_and_digit_free_secrets_are_masked(spark):
    # Made-up credentials, each with what must be left of its text.
    pairs = [("the mill password=Tr0ub4dor&3 runs", "the mill password=[secret] runs"),
             ("set api_key=AbCdEfGhIjKlMnOpQrStUv, then go", "set api_key=[secret], then go"),
             ('{"user": "a", "password": "four wet 7 mills", "b": 1}', '{"user": "a", "password": "[secret]", "b": 1}'),
             ("MILL_SERVER_ACCESS_KEY=k7&x a k7 x", "MILL_SERVER_ACCESS_KEY=[secret] a k7 x"),
             ("pwd: a1\nthe a1 road", "pwd: [secret]\nthe a1 road"),
             ("token = 'Qr7&tuvw' and again Qr7&tuvw.", "token = '[secret]' and again [secret]."),
             ('password="" and no more', 'password="" and no more')]
    words = [(100 + i, f"an enverchkeitbelichen mill by order 45241322646528{i:02d}") for i in range(30)]
    masked = masked_texts(spark.createDataFrame([*enumerate(a for a, _ in pairs), *words], "doc_id long, text string"))
    assert masked == dict(enumerate(b for _, b in pairs)) | dict(words)


def test_candidates_are_numbered_by_word(spark):
    text = " see  token = 'a b' c/0123456789abcdef,fedcba9876543210 end"
    found = secret_scan.find_candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.place, r.part, r.before, r.after, r.candidate, r.assigned) for r in found] == [
        (4, 0, "token =", "c/0123456789abcdef,fedcba9876543210", "a b", True),
        (5, 0, "= 'a b'", "end", "c/0123456789abcdef", False), (5, 1, "= 'a b'", "end", "fedcba9876543210", False)]


def test_personal_spans_equal_regular_expressions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def digits(text):
        return re.sub(r"\D", "", text)

    valid = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
             "card": lambda t: 16 <= len(digits(t)) <= 19 and personal_data.passes_luhn(digits(t)),
             "phone": lambda t: 8 <= len(digits(t)) <= 15}
    draw = random.Random(4)
    parts = ["a@b.c", "@", ".", "..", "1.2.3.4", "256.1.1.1", "+1 (264) 555-1012", "4111 1111 1111 1111", "4111111111111111",
             " ", "-", "x", "é", "(", "+", "7", "@d.e-f.", "\n"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(12)))
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])]
        assert [s for s in personal_data.personal_spans(text) if s[0] in patterns] == want, text
    assert personal_data.personal_spans("see https://a.b/c?d IBAN: DE44 5001 0517 5407 3249 31.")[-1][0] == "account"


def test_quality_on_held_out_documents(spark):
    good = [" ".join(words(i, 150)).capitalize() + "." for i in range(60)]
    bad = [" ".join(words(i, 100) + [w.upper() + "!!" for w in words(i, 40)]) for i in range(100, 160)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(frame.select("doc_id", "text"), frame.where("doc_id % 3 > 0").select("doc_id", "quality"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], frame.schema)
    scored = quality.score_quality(frame.union(odd), model).collect()
    held = [r for r in scored if r.doc_id < 900 and r.doc_id % 3 == 0]
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in held]) >= 0.95
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 122


def test_without_labels_no_text_is_rejected(spark, docs):
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_common_words_count_all_texts(spark, docs):
    frame = spark.createDataFrame([("The mill, the Mill",), (None,), ("the river",)], "text string")
    assert secret_scan.common_words(F.col("text"), docs=frame) == ["the", "mill", "river"]


def test_similar_texts_equal_brute_force(spark, docs):
    draw = random.Random(9)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    base, passage = words(50, 120), words(51, 60)
    for i in range(100, 190):  # near copies around the threshold, and texts that share a passage
        text = base[:]
        for _ in range(draw.randrange(7)):
            text[draw.randrange(len(text))] = f"edit{i}"
        rows.append((i, " ".join(text if i % 3 else passage + words(i, 40))))
    got = {r.doc_id: r for r in jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if root[a] != root[b] else 0
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low = min(root[a], root[b])
                root = {i: low if r in (root[a], root[b]) else r for i, r in root.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.similar_texts(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    found = dict(components.components(links).collect())
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_fingerprints_add_up(spark, docs):
    def fp(text):
        return fingerprints.fingerprint(F.lit(text))

    a, b = "First line.\nSecond line. Third!", "Fourth line?\nFifth"
    row = spark.range(1).select(
        (fp(a + "\n" + b) == fp(b + "\n" + a)).alias("order"),
        (fingerprints.combine(fp(a), fp(b)) == fp(a + "\n" + b)).alias("add"),
        (fingerprints.combine(fp(a + "\n" + b), fp(b), -1) == fp(a)).alias("remove"),
        (fp(a) != fp(b)).alias("differ"), fingerprints.likeness(fp(a), fp(a)).alias("same")).first()
    assert tuple(row) == (True, True, True, True, 1.0)
    texts = [(r.doc_id, r.text or "") for r in docs.orderBy("doc_id").collect()]
    edited = {r.doc_id: r.edited for r in edits.half_replaced(docs).collect()}
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        assert edited[i] == text[:len(text) - half] + following[:half]
