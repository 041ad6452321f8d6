"""Versioned tables, revisions in place, CSV without loss, small text rules and the SVM solver."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from presslens import schema
from presslens.functions.dates import parse_published_at
from presslens.operators import lexicon, profile
from presslens.sources import ingest, versions

DAY = dt.datetime(2017, 1, 2, 3, 4, 5, 678901)


def article(idx, body="b", author=None):
    return (idx, idx, "2017-01-01", 2017, 1, 1, author, f"t{idx}", body, None, None, "Outlet", DAY)


def test_new_input_is_added_and_half_written_versions_are_not_read(spark, tmp_path):
    folder = str(tmp_path)
    for first, last in ((0, 9), (0, 9), (5, 20)):
        got = ingest.ingest_articles(spark.createDataFrame([article(i) for i in range(first, last)], schema.ARTICLES), folder)
    assert sorted(r.idx for r in got.collect()) == list(range(20))
    broken = versions.next_path(spark, f"{folder}/articles", "base")
    got.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert versions.read_current(spark, f"{folder}/articles", got.schema).count() == 20


def test_revisions_merge_in_place_in_any_order(spark, tmp_path):
    articles = spark.createDataFrame([article(i) for i in range(4)], schema.ARTICLES)
    columns = "revision_id bigint, idx bigint, op string, revised_at timestamp, title string, article string, section string, author string"
    feed = [
        (1, 0, "update", DAY, "first", None, None, None),
        (2, 0, " Update", DAY + dt.timedelta(1), "second", None, None, None),
        (3, 1, "delete", DAY, None, None, None, None),
        (4, 99, "update", DAY, "x", None, None, None),
    ]
    for part in (feed[1:], feed[:1], feed):
        got = ingest.apply_revisions(articles, spark.createDataFrame(part, columns), str(tmp_path))
    assert sorted((r.idx, r.title, r.n_revisions) for r in got.collect()) == [(0, "second", 2), (2, "t2", 0), (3, "t3", 0)]


def test_csv_keeps_every_string_and_overwrites_only_when_asked(spark, tmp_path):
    bodies = ["", None, "\\N", "\\\\N", "N", '"', 'a "b", c\r\nd\n', " x ", "\\", ",", "​", '""']
    rows = spark.createDataFrame([article(i, b, b) for i, b in enumerate(bodies)], schema.ARTICLES)
    path = str(tmp_path / "csv")
    ingest.write_csv(rows, path)
    want = sorted(map(tuple, rows.collect()))
    assert sorted(map(tuple, ingest.read_csv(spark, path).collect())) == want
    ingest.write_csv(rows.limit(1), path)
    assert ingest.read_csv(spark, path).count() == len(bodies)
    ingest.write_csv(rows.limit(1), path, overwrite=True)
    assert ingest.read_csv(spark, path).count() == 1


def test_dates_plurals_and_row_copies(spark):
    dates = spark.createDataFrame([("2017-01-01 10:00:00",), ("2017-01-01 10:00:00\n",), ("2017-01-01\n",)], "date string")
    assert [r[0] is None for r in dates.select(parse_published_at("date")).collect()] == [False, True, True]
    counts = spark.createDataFrame([("lo", 2), ("los", 3), ("loss", 50), ("s", 1), ("as", 4), ("asss", 5)], "term string, n bigint")
    assert dict(lexicon.fold_plurals(counts, []).collect()) == {"lo": 55, "s": 1, "as": 4, "asss": 5}
    rows = [(1, DAY), (1, DAY + dt.timedelta(microseconds=1)), (2, DAY), (2, DAY)]
    copies = profile.profile_duplicates(spark.createDataFrame(rows, "idx bigint, at timestamp"))
    assert [tuple(r) for r in copies.collect()] == [(2, 2)]


def uneven_rows(spark):
    """Made-up sparse rows: a few terms stand in most of them, the others in few."""
    pick = np.random.default_rng(7)
    share = 1 / np.arange(1, 301)
    rows = []
    for _ in range(3000):
        at = np.flatnonzero(pick.random(300) < share * 0.9)
        rows.append((float(pick.integers(0, 3)), at.tolist(), np.ones(len(at)).tolist()))
    return spark.createDataFrame(rows, "label double, indices array<int>, values array<double>").repartition(5).persist()
