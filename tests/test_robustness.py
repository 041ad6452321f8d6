"""Saved, streamed and grouped classifiers against plain ones and against SQL."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from presslens import schema
from presslens.operators import evaluate, grouped_classifier, split, text_classifier
from presslens.operators.features import term_counts
from presslens.plans import robustness
from presslens.streaming import article_stream
from tests.conftest import data_root, duck, rows_of, sql_rows
from tests.test_models import corpus

STOP = ["the", "of"]


def test_a_section_is_classified_as_by_a_fit_of_its_own(spark):
    docs = [(g, i + 1000 * k, c, t) for k, g in enumerate(["home", "abroad", "sport"]) for i, c, t in corpus(60 + 20 * k, k)]
    frame = spark.createDataFrame(docs, "section string, idx bigint, publication string, clean_text string")
    parts = split.stratified_split(frame, 0.3, 7, within=("section",)).persist()
    told, sums = grouped_classifier.fit_and_predict(term_counts(frame, STOP, "1-2"), parts, "section", 0.5, 25)
    got = {(r["section"], r["idx"]): r["predicted"] for r in told.collect()}
    for g in ("home", "abroad", "sport"):
        mine = frame.join(parts.where(f"section = '{g}'").select("idx", "part"), "idx")
        model = text_classifier.fit(mine.where("part = 'train'"), STOP, "1-2", 0.5, 25)
        alone = {r["idx"]: r["predicted"] for r in model.predict(mine.where("part = 'test'").drop("part")).collect()}
        assert {i: p for (s, i), p in got.items() if s == g} == alone
        lone_parts = split.stratified_split(frame.where(f"section = '{g}'"), 0.3, 7)
        assert rows_of(lone_parts) == rows_of(parts.where(f"section = '{g}'").drop("section"))
    assert {r["section"] for r in sums.select("section").distinct().collect()} == {"home", "abroad", "sport"}


def test_scores_by_key_match_their_definitions(spark):
    pick = random.Random(3)
    rows = [(m, pick.choice("abc"), pick.choice("abcd")) for m in (1, 1, 2) for _ in range(40)] + [(3, "a", "b")]
    groups = defaultdict(list)
    for m, y, p in rows:
        groups[m].append((y, p))
    for r in evaluate.scores_by(spark.createDataFrame(rows, "month int, publication string, predicted string"), ["month"]).collect():
        told = groups[r["month"]]
        f1 = []
        for c in {x for pair in told for x in pair}:
            tp = sum(y == p == c for y, p in told)
            precision = tp / max(sum(p == c for _, p in told), 1)
            recall = tp / max(sum(y == c for y, _ in told), 1)
            f1.append(2 * precision * recall / (precision + recall) if tp else 0)
        assert r["n"] == len(told)
        assert r["accuracy"] == pytest.approx(sum(y == p for y, p in told) / len(told))
        assert r["macro_f1"] == pytest.approx(sum(f1) / len(f1))
        assert r["majority_share"] == pytest.approx(max(sum(y == c for y, _ in told) for c in "abc") / len(told))


def test_a_saved_model_scores_a_stream_with_repeats_and_restarts_as_sql_does(spark, tmp_path):
    data_dir = f"{data_root()}/odd"
    model, landing, progress, out = (str(tmp_path / x) for x in ("model", "landing", "progress", "out"))
    robustness.save_past_model(spark, data_dir, model)
    later = robustness.arrived(spark, data_dir, late=True)
    first, second = later.randomSplit([0.5, 0.5], seed=1)
    for delivery in (first, second.union(first.limit(20))):  # some articles are delivered again after the restart
        delivery.coalesce(2).write.mode("append").parquet(landing)
        article_stream.start_scoring(spark, landing, progress, out, model).awaitTermination()
    columns, want = sql_rows(duck(data_dir), robustness.SCORED_ARTICLES_SQL)
    got = article_stream.read_scored(spark, out)
    assert got.columns == columns and rows_of(got) == want


def test_sections_follow_the_split_laws(spark):
    data_dir = f"{data_root()}/sf0.01"
    columns, want = sql_rows(duck(data_dir), f"""
        WITH a AS (SELECT DISTINCT idx, publication, lower(trim(section, ' ')) AS section FROM articles
                   WHERE publication IS NOT NULL AND article IS NOT NULL AND trim(section, ' ') <> ''),
             o AS (SELECT section, publication, count(*) AS n FROM a GROUP BY ALL HAVING count(*) >= {robustness.MIN_SECTION_ARTICLES})
        SELECT section, CAST(count(*) AS INTEGER) AS n_outlets, CAST(ceil({schema.TEST_SHARE} * sum(n)) AS BIGINT) AS n_test
        FROM o GROUP BY section HAVING count(*) > 1""")
    got = robustness.section_classification(spark, data_dir).persist()
    assert rows_of(got.select(columns)) == want
    assert got.where("least(accuracy, macro_f1, majority_share) < 0 OR greatest(accuracy, macro_f1, majority_share) > 1").count() == 0


def test_terms_are_counted_inside_each_document_without_a_hash_table(spark, capsys):
    frame = spark.createDataFrame([(1, "aa bb aa cc aa bb"), (2, ""), (3, "cc")], "idx bigint, clean_text string")
    counts = term_counts(frame, ["cc"], "1-2")
    assert sorted(map(tuple, counts.collect())) == [(1, "aa", 3), (1, "aa aa", 1), (1, "aa bb", 2), (1, "bb", 2), (1, "bb aa", 1)]
    counts.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and "Exchange" not in plan
