"""Quality rules with a filter for lines that many documents of a host share.

Menus, notices and licence lines recur across the documents of one host. Each
line is hashed after lower-casing and joining its words; a line found in more
than a set share of the host's distinct texts is boilerplate, and so is a long
line found in very many of them. A document that
would lose over half of its words with these lines is depleted and rejected,
as are documents that are short or repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import SPACE, SPACE_CHARS, n_words_of, read_table, settle, words_of

# A line is boilerplate if at least MIN_DOCS distinct texts of its host and
# over MAX_SHARE of them carry it. Exact copies of a text count once.
MIN_DOCS = 10
MAX_SHARE = 0.05
# A line of LONG_LINE words or more is boilerplate in MANY_DOCS texts of a host, whatever their share.
LONG_LINE = 8
MANY_DOCS = 1000
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"


def line_hash(line: Column) -> Column:
    """Hash of a line after lower-casing and turning white space into single spaces."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACE_CHARS)), SPACE, " ")))


def lines_of(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != ""
    )


def repeated_window_words(windows: Column) -> Column:
    """Words covered by 3-word windows whose hash occurs twice or more.

    ``windows`` holds (hash, position) structs in sorted order. Equal hashes
    are neighbours there, and each repeated window adds the words that the one
    before it in the text does not cover.
    """
    repeated = F.filter(
        windows,
        lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]),
    )
    places = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, p: F.struct((acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n"), p.alias("last")),
    )
    return covered["n"]


def text_rules(docs: DataFrame, host_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of each text and its lines as (hash, words) pairs."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    split = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(F.col(f"`{host_col}`").cast("string"), F.lit("")).alias("host"),
        F.xxhash64(text).alias("text_hash"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines_of(text).alias("lines"),
        words_of(text).alias("words"),
    )
    hashed = split.select(
        "row", "doc_id", "host", "text_hash", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(line_hash(x).alias("line"), n_words_of(x).alias("words"))).alias("lines"),
        F.when(
            F.size("words") > 2,
            F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    placed = hashed.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )
    return placed.withColumn(
        "n_repeat_words", F.coalesce(repeated_window_words(F.col("windows")), F.lit(0)).cast("long")
    ).drop("windows")


def frequent_lines(
    texts: DataFrame, min_docs: int = MIN_DOCS, max_share: float = MAX_SHARE, many_docs: int = MANY_DOCS
) -> DataFrame:
    """Boilerplate lines (host, line) of a table of ``text_rules``."""
    carried = (
        texts.select("host", "text_hash", F.explode(F.array_distinct("lines")).alias("at"))
        .groupBy("host", F.col("at.line").alias("line"), "text_hash")
        .agg(F.max("at.words").alias("words"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("words").alias("words"))
        .where(F.col("n_docs") >= F.least(F.lit(min_docs), F.lit(many_docs)))
    )
    hosts = texts.groupBy("host", "text_hash").agg(F.lit(1).alias("one")).groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs")
    )
    common = (F.col("n_docs") >= min_docs) & (F.col("n_docs") > max_share * F.col("host_docs"))
    many = (F.col("n_docs") >= many_docs) & (F.col("words") >= LONG_LINE)
    return carried.join(hosts, "host").where(common | many).select("host", "line")


def judge(
    docs: DataFrame,
    host_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = MIN_DOCS,
    max_share: float = MAX_SHARE,
    many_docs: int = MANY_DOCS,
) -> DataFrame:
    """Statistics and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_words, removed_lines (hashes of the
    lines to cut, for ``strip_lines``) and kept. Null texts have no words and
    fail. Documents without a host form one host.
    """
    texts = settle(text_rules(docs, host_col, id_col, text_col), "text-rules")
    boilerplate = settle(frequent_lines(texts, min_docs, max_share, many_docs), "frequent-lines")
    removed = (
        texts.select("row", "host", F.explode("lines").alias("at"))
        .select("row", "host", "at.line", "at.words")
        .join(boilerplate, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = 2 * F.col("removed_words") > F.col("n_words")
    return (
        texts.drop("lines")
        .join(removed, "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & ~depleted)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "removed_words", "removed_lines",
        )
    )


def strip_lines(text: Column, removed_lines: Column) -> Column:
    """The text without the lines whose hashes ``judge`` listed for it."""
    cut = F.coalesce(removed_lines, F.array().cast("array<bigint>"))
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(cut, line_hash(x))), "\n")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules over all documents, with the source as host."""
    return judge(read_table(spark, data_dir, "documents"), "source").drop("removed_lines")
