"""Mixture-controlled packing: every token once, no padding, and the target mixture in each sequence. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamlens.llm import mixture_packing as mp

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SHARES = {"web": 0.6, "books": 0.25, "code": 0.1, None: 0.05}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    sources = draw.choices(list(SHARES), list(SHARES.values()), k=400)
    rows = [(i, " ".join(draw.choices(["mill", "river", "stone", "walks", "42"], k=draw.choice([0, 5, 80, 80, 600]))), s)
            for i, s in enumerate(sources)]
    return rows + [(900, None, "web"), (901, "", "rare"), (901, "mill river", "rare"), (None, "stone", "web")]


@pytest.mark.parametrize("partition_tokens", [1 << 22, 3000])
def test_every_token_is_packed_once_in_full_sequences(spark, texts, monkeypatch, partition_tokens):
    monkeypatch.setattr(mp, "PARTITION_TOKENS", partition_tokens)
    docs = spark.createDataFrame([(*row, 7) for row in texts], "doc_id long, text string, source string, position int").repartition(3)
    rows = mp.pack_mixture(docs, TOKENIZER, 2, length=256, least_piece=8).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    whole = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 2] for i, text, _ in texts if i != 901}
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        filled[r.sequence_id].append((r.offset, r.length, r.source))
    for doc_id, ids in whole.items():
        assert [i for start, piece in sorted(pieces[doc_id]) for i in piece] == ids
    assert sum(len(ids) for _, ids in pieces[901]) == 4
    sizes = []
    for members in filled.values():
        end = 0
        for offset, size, _ in sorted(members, key=lambda m: m[0]):
            assert offset == end
            end += size
        sizes.append(end)
    assert all(size & (size - 1) == 0 for size in sizes) and len({s for s in sizes if s < 256}) == sum(s < 256 for s in sizes)
    total = sum(sizes)
    share = {s: sum(r.length for r in rows if r.source == s) / total for s in SHARES}
    for members in filled.values():
        if sum(size for _, size, _ in members) == 256:
            held = Counter()
            for _, size, source in members:
                held[source] += size
            assert all(abs(held[s] - 256 * share[s]) <= 4 * 8 for s in SHARES)


def test_each_window_gets_every_sources_share():
    sequences = mp._Sequences(4000, 100)
    pieces = list(mp.fill_windows([[(0, 1000)], [(1, 3000)]], 0, sequences, 5))
    first = [sum(size for row, _, size, number, _ in pieces if row == 0 and number == n) for n in range(40)]
    assert set(first) == {25} and sum(size for _, _, size, _, _ in pieces) == 4000


def test_given_weights(spark, monkeypatch):
    monkeypatch.setattr(mp, "PARTITION_TOKENS", 500)
    docs = spark.createDataFrame([(i, "mill " * 49, "a" if i % 4 else "b") for i in range(80)], "doc_id long, text string, source string")
    rows = mp.pack_mixture(docs, TOKENIZER, 2, length=200, weights={"a": 1.0, "b": 1.0}, least_piece=8).collect()
    held = Counter()
    for r in rows:
        held[r.sequence_id, r.source] += r.length
    # 1,000 tokens of b last for ten sequences of 200; a fills the other ten alone.
    assert sum(held[n, "b"] for n in range(20)) == 1000
    assert all(abs(held[n, "b"] - 100) <= 24 for n in range(1, 9)) and all(held[n, "b"] == 0 for n in range(11, 20))


def test_no_rows(spark):
    assert mp.pack_mixture(spark.createDataFrame([], "doc_id long, text string, source string"), TOKENIZER, 2).count() == 0
