"""Text normalisation, tokenisation and strict date parsing on hand-made rows."""

from __future__ import annotations

import datetime

import regex

from presslens.functions import dates, text


def python_clean(s):
    """The cleaning rules spelt out in plain Python, as an independent check."""
    if s is None:
        return ""
    s = regex.sub(r"^[^\n]*\n", "", s, count=1)
    s = s.lower()
    s = regex.sub("[‘’`]", "'", s)
    s = regex.sub(r"[^\p{L}\p{N}_']", " ", s)
    s = regex.sub(r"\p{Nd}+", " ", s)
    return regex.sub(" +", " ", s).strip()


# Made-up article bodies with odd shapes: null, empty, only a headline line,
# curly apostrophes, digits, accents, tabs and runs of punctuation.
BODIES = [
    None,
    "",
    "Headline only",
    "HEADLINE\nThe Fed’s rate rose 2.5% in 2019 — again!",
    "Title\n\n  Café   au\tlait, l`ami... 42nd   street  ",
    "x\nsnake_case and don't STOP 007",
    "line one\nline two\nline three",
]


def test_clean_text_matches_python_rules(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "idx int, body string")
    got = {r["idx"]: r["c"] for r in df.select("idx", text.clean_text("body").alias("c")).collect()}
    for i, b in enumerate(BODIES):
        assert got[i] == python_clean(b), (b, got[i])


def test_word_count_and_tokens(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "idx int, body string")
    c = text.clean_text("body")
    rows = df.select(
        "idx",
        c.alias("c"),
        text.word_count(c).alias("n"),
        text.analyser_tokens(c).alias("tok"),
    ).collect()
    for r in rows:
        expected = [w for w in r["c"].split(" ") if w]
        assert r["n"] == len(expected)
        assert r["tok"] == regex.findall(r"[\p{L}\p{N}_]{2,}", r["c"])


def test_ngrams_and_stopwords(spark):
    df = spark.createDataFrame([(["a", "bb", "cc", "a"],), ([],), (["solo"],)], "t array<string>")
    rows = df.select(
        text.bigrams("t").alias("bi"),
        text.ngrams("t", "1-2").alias("uni_bi"),
        text.without_words("t", ["a"]).alias("kept"),
    ).collect()
    assert rows[0]["bi"] == ["a bb", "bb cc", "cc a"]
    assert rows[0]["uni_bi"] == ["a", "bb", "cc", "a", "a bb", "bb cc", "cc a"]
    assert rows[0]["kept"] == ["bb", "cc"]
    assert rows[1]["bi"] == [] and rows[2]["bi"] == []


def test_remove_words_is_whole_word(spark):
    df = spark.createDataFrame([("reuters said reutersbased reuters_x new york times",)], "c string")
    out = df.select(text.remove_words("c", ["reuters", "new york times"]).alias("o")).first()["o"]
    assert out == "said reutersbased reuters_x"


def test_parse_published_at_is_strict(spark):
    cases = [
        ("2017-02-28", datetime.datetime(2017, 2, 28)),
        ("2016-12-31 23:59:59", datetime.datetime(2016, 12, 31, 23, 59, 59)),
        ("2017-02-30", None),
        (" 2017-01-01", None),
        ("2017-1-01", None),
        ("2017-01-01 24:00:00", None),
        ("2017-01-01T10:00:00", None),
        (None, None),
        ("not a date", None),
    ]
    df = spark.createDataFrame(cases, "s string, expected timestamp")
    for r in df.select("expected", dates.parse_published_at("s").alias("got")).collect():
        assert r["got"] == r["expected"]
    months = spark.createDataFrame([(datetime.datetime(2020, 2, 14, 5),)], "ts timestamp").select(
        dates.month_start("ts").alias("a"), dates.month_end("ts").alias("b")
    ).first()
    assert months["a"] == datetime.date(2020, 2, 1) and months["b"] == datetime.date(2020, 2, 29)


def test_each_word_is_looked_up_in_a_set_of_stopwords(spark, capsys):
    stop = [f"w{i}" for i in range(50)]
    frame = spark.createDataFrame([(["w1", "kept", "w49", "w50"],)], "t array<string>").select(text.without_words("t", stop).alias("t"))
    assert frame.first().t == ["kept", "w50"]
    frame.explain()
    assert "INSET" in capsys.readouterr().out
