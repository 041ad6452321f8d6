"""Quality rules, sharding and mixing against plain versions of their definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from presslens.llm import line_rules, mixing, sharding
from tests.llm.conftest import invented


def words(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def slow_rules(text):
    w, text = words(text), text or ""
    at = defaultdict(list)
    for i in range(len(w) - 2):
        at[tuple(w[i : i + 3])].append(i)
    repeated = {j for places in at.values() if len(places) > 1 for i in places for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if words(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_match_plain_counts(spark, odd_docs, odd_rows, no_docs):
    more = [(100, "a b c a b c a b c d a b"), (101, "x x x x x"), (102, "## *a* $b$\n\n## *a* $b$\nq")]
    got = line_rules.judge(odd_docs.select("doc_id", "text", "source").union(spark.createDataFrame([(*r, "s") for r in more], "doc_id bigint, text string, source string")), "source").collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert found == Counter((r[0], *slow_rules(r[1])) for r in [*odd_rows, *more])
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert line_rules.judge(no_docs, "source").count() == 0


def test_shared_lines_are_removed_and_depleted_documents_rejected(spark):
    menu = invented(99, 70)
    rows = [(i, "busy", f"{menu.upper()}  \n{invented(i, 60)}") for i in range(12)]
    rows += [(i, "busy", f"{menu}\n{invented(i, 90)}") for i in range(12, 24)]
    rows += [(i, "other", f"{menu}\n{invented(i, 60)}") for i in range(24, 30)]
    rows += [(i, "copies", f"{menu}\n{invented(7, 60)}") for i in range(30, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, host string, text string")
    got = {r.doc_id: r for r in line_rules.judge(docs, "host").collect()}
    assert {i for i in got if not got[i].kept} == set(range(12))
    assert got[13].removed_words == 70 and got[25].removed_words == 0 and got[31].removed_words == 0
    verdicts = spark.createDataFrame([(13, got[13].removed_lines)], "doc_id bigint, cut array<bigint>")
    assert docs.join(verdicts, "doc_id").select(line_rules.strip_lines(F.col("text"), F.col("cut"))).first()[0] == invented(13, 90)


def test_long_lines_in_many_texts_of_a_large_source_are_removed(spark):
    notice = invented(98, 70)
    rows = [(i, "hot", f"{notice}\nRead more\n{invented(i, 60)}" if i < 1000 else f"text {i}") for i in range(25_000)]
    got = line_rules.judge(spark.createDataFrame(rows, "doc_id bigint, host string, text string"), "host").where("doc_id < 1000").collect()
    assert len(got) == 1000 and all(r.removed_words == 70 and not r.kept for r in got)


def test_shards_follow_the_id_and_grow_only_into_the_new_one(spark, odd_docs, odd_rows, no_docs):
    got = sharding.assign_shards(odd_docs, [1.0] * 5).collect()
    sizes = Counter((r[0], len((r[1] or "").encode()) + 1, crc32((r[1] or "").encode())) for r in odd_rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == sizes
    assert len({(r.doc_id, r.shard) for r in got}) == len({r.doc_id for r in got})
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(no_docs, [1.0, 1.0]).count() == 0
    many = spark.range(20_000).select(
        sharding.shard_of(F.col("id"), [1.0, 2.0, 1.0]).alias("old"), sharding.shard_of(F.col("id"), [1.0, 2.0, 1.0, 1.0]).alias("new")
    ).collect()
    assert all(r.new in (r.old, 3) for r in many)
    shares = Counter(r.old for r in many)
    assert abs(shares[1] / 20_000 - 0.5) < 0.02 and abs(shares[0] / 20_000 - 0.25) < 0.02


def test_written_shards_hold_every_document_once(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs.drop("key.a"), str(tmp_path / "shards"), [1.0, 1.0])
    assert spark.read.parquet(str(tmp_path / "shards")).count() == odd_docs.count()


def slow_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Deal the excess of full sources to the others until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, budget = set(), share * sum(sizes.values())
    while True:
        left = budget - sum(most * sizes[s] for s in full)
        spare = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / spare for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_the_targets(spark, odd_docs, odd_rows, no_docs):
    rows = [(i, invented(i, 20 + i * 37 % 400), ["b", "a", "é", None, "c"][i * i % 7 % 5]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.plan_mix(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets, taken = slow_targets(sizes), Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"]) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source], rel=1e-9)
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)
    assert mixing.plan_mix(no_docs).count() == 0
    plan = mixing.plan_mix(odd_docs)
    assert plan.count() == len(odd_rows)
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_rates_tilt_with_size_in_one_direction(spark):
    rows = [(i, invented(i, 10 + i), "ab"[i % 2]) for i in range(400)]
    got = mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), weights=[5.0, 1.0], share=1.0).collect()
    for source, sign in (("a", 1), ("b", -1)):
        part = sorted((r["size"], r.copies) for r in got if r.source == source)
        low, high = part[: len(part) // 3], part[-len(part) // 3 :]
        assert sign * (sum(c for _, c in high) - sum(c for _, c in low)) > 0
