"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

from presslens.llm import exact_dedup, simhash
from presslens.llm.components import connected
from tests.conftest import data_root, duck, rows_of, sql_rows
from tests.llm.conftest import invented


def plain(text):
    return re.sub("[ \t-\r]+", " ", text or "")


def last(value):
    return (value is None, value or 0)


def test_exact_groups_match_brute_force(odd_docs, odd_rows):
    groups = defaultdict(list)
    for r in odd_rows:
        groups[plain(r[1])].append(r[0])
    want = Counter()
    for text, ids in groups.items():
        digest, first = hashlib.sha256(text.encode()).hexdigest(), min(ids, key=last)
        want.update((i, digest, first, len(ids)) for i in ids)
    got = exact_dedup.duplicate_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_exact_duplicates_match_sql(spark):
    folder = f"{data_root()}/sf0.01"
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    columns, want = sql_rows(con, exact_dedup.EXACT_DUPLICATES_SQL)
    got = exact_dedup.exact_duplicates(spark, folder)
    assert got.columns == columns and rows_of(got) == want


def test_dropping_copies_keeps_one_row_of_each_text_and_all_columns(odd_docs, odd_rows, no_docs):
    left = exact_dedup.drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(plain(r.text) for r in left.collect()) == Counter({plain(r[1]): 1 for r in odd_rows})
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def slow_fingerprint(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, bits):
    """Smallest id reachable over all pairs within ``bits`` bits."""
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j][1]).bit_count() <= bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((prints[i][0] for i in range(len(prints)) if group[i] == g), key=last) for g in set(group)}
    return Counter((prints[i][0], prints[i][1], smallest[group[i]]) for i in range(len(prints)))


def test_near_groups_match_all_pairs(odd_docs, odd_rows, no_docs):
    got = simhash.near_duplicate_groups(odd_docs).collect()
    want = brute_components([(r[0], slow_fingerprint(r[1])) for r in odd_rows], 2)
    assert Counter((r.doc_id, r.print % 2**64, r.component_id) for r in got) == want
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len({r.component for r in got})


def test_close_fingerprints_are_linked_for_every_distance(spark):
    base = 0x8F0F_1234_5678_9ABC
    prints = [base]
    for i in range(40):  # a chain of small steps, some of them over the limit
        prints.append(prints[-1] ^ (1 << (i * 7 % 64)) ^ (1 << (i * 11 % 64)) ^ (0 if i % 3 else 1 << (i * 5 % 64)))
    prints = sorted(set(prints))
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "print bigint")
    for bits in (1, 2, 3):
        roots = {r.node % 2**64: r.root for r in connected(simhash.near_prints(frame, bits)).collect()}
        names = Counter(str(roots.get(p, p - 2**64 if p >= 2**63 else p)) for p in prints)
        want = Counter(v for _, _, v in brute_components([(i, p) for i, p in enumerate(prints)], bits).elements())
        assert sorted(names.values()) == sorted(want.values())


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)] + [(1000, 1000)]
    got = dict(connected(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1400)}


def test_one_changed_word_in_a_long_text_is_a_near_copy(spark):
    text = invented(3, 2000)
    rows = [(1, text), (2, text.replace("river", "brook", 1)), (3, invented(4, 2000))]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), max_bits=6).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
