"""Greeting review, letters and case mapping on small hand-made inputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlens.functions.text import upper_letter
from streamlens.operators import greetings, letters


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def kept(spark, lines, prefix="hello"):
    df = greetings.review_greetings(lines_df(spark, lines), prefix)
    return Counter(r.line for r in df.collect())


@pytest.mark.parametrize("lines, expected", [
    (["hello, is the ferry late?"], ["hello, is the ferry late?"]),
    (["HELLO from Pier 4"], ["hello from pier 4"]),
    (["The kettle is on."], []),
    (["Soup at noon", "hello to the night shift", "Bring a lamp", "HeLLo, harbour"],
     ["hello to the night shift", "hello, harbour"]),
    ([], []),
    ([" hello", "Helloween", "HELLO", "hello", "\thello", ""], ["helloween", "hello", "hello"]),
])
def test_greeting_filter(spark, lines, expected):
    assert kept(spark, lines) == Counter(expected)


def test_greeting_filter_full_lower_casing(spark):
    # Turkish dotted capital I lower-cases to 'i' + U+0307; a final capital sigma to 'ς'.
    out = kept(spark, ["HELLO İSTANBUL", "HELLO ΟΔΟΣ", "HELLOΣ"])
    assert out == Counter(["hello i̇stanbul", "hello οδος", "helloς"])


def test_greeting_filter_ignores_ascii_case(spark):
    lines = ["Hello There", "hELLO", "say hello", "HeLLo wOrLd"]
    swapped = [l.swapcase() for l in lines]
    assert kept(spark, lines) == kept(spark, swapped)


def test_prefix_lines_is_case_sensitive(spark):
    df = greetings.prefix_lines(lines_df(spark, ["hello", "Hello", " hello", "ｈｅｌｌｏ", "hellothere"]))
    assert sorted(r.line for r in df.collect()) == ["hello", "hellothere"]


def letter_counts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r.letter: r["count"] for r in letters.count_letters(df, "text").collect()}


@pytest.mark.parametrize("texts, expected", [
    ([], {}),
    (["a"], {"A": 1}),
    (["Hello", "World!"], {"H": 1, "E": 1, "L": 3, "O": 2, "W": 1, "R": 1, "D": 1}),
    (["ßéÉ 1!"], {"ß": 1, "É": 2}),
    (["", None, "\U0001D41A"], {}),
    (["ÿ"], {"Ÿ": 1}),
    (["ŉǰᾀᾳǅ"], {"ŉ": 1, "ǰ": 1, "ᾈ": 1, "ᾼ": 1, "Ǆ": 1}),
    (["ẞß"], {"ẞ": 1, "ß": 1}),
    (["é"], {"E": 1}),
])
def test_letter_counts(spark, texts, expected):
    assert letter_counts(spark, texts) == expected


def test_letter_counts_sum_to_letter_total(spark):
    texts = ["Grüße, Ἀθῆναι!", "Привет мир", "日本語テキスト", "नमस्ते", "İyi günler", "ǅemal ﬁne", "x‍y"]
    counts = letter_counts(spark, texts)
    import unicodedata
    total = sum(1 for t in texts for c in t if ord(c) <= 0xFFFF and unicodedata.category(c).startswith("L"))
    assert sum(counts.values()) == total


def test_upper_letter_is_one_character(spark):
    chars = ["ß", "ŉ", "ǰ", "ΐ", "ᾀ", "ᾈ", "ᾳ", "ῼ", "ǅ", "ǆ", "µ", "ÿ", "ı", "i", "ﬁ", "ƛ", "ɤ", "a"]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = {r.c: r.u for r in df.select("c", upper_letter(F.col("c")).alias("u")).collect()}
    assert all(len(v) == 1 for v in got.values())
    assert got["ß"] == "ß" and got["ŉ"] == "ŉ" and got["ǰ"] == "ǰ" and got["ΐ"] == "ΐ"
    assert got["ᾀ"] == "ᾈ" and got["ᾈ"] == "ᾈ" and got["ᾳ"] == "ᾼ" and got["ǆ"] == "Ǆ"
    assert got["µ"] == "Μ" and got["ÿ"] == "Ÿ" and got["ı"] == "I" and got["ƛ"] == "ƛ" and got["a"] == "A"


def test_character_occurrences_rebuild_text(spark):
    texts = ["a😀b́", "", None, "tab\there"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string")
    rows = letters.character_occurrences(df, "line_id", "text").collect()
    rebuilt = {}
    for r in sorted(rows, key=lambda r: (r.line_id, r.position)):
        rebuilt[r.line_id] = rebuilt.get(r.line_id, "") + r.character
    assert rebuilt == {0: "a😀b́", 3: "tab\there"}


def test_counts_do_not_depend_on_partitioning(spark):
    texts = [f"Line {i} Ünïcödé ß {'x' * (i % 7)}" for i in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    a = {tuple(r) for r in letters.count_letters(df.repartition(1), "text").collect()}
    b = {tuple(r) for r in letters.count_letters(df.repartition(13), "text").collect()}
    assert a == b
