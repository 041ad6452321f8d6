"""Token counts, segmentation, chat format, page text and the classifier."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from presslens.llm import chat_format, page_text, piece_dropout, quality_fm, token_counts
from tests.llm.conftest import invented


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_those_of_whole_texts(odd_docs, odd_rows, no_docs, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    want = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False))) for r in odd_rows)
    got = token_counts.count_tokens(odd_docs, tokenizer_file).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)
    assert token_counts.count_tokens(no_docs, tokenizer_file).count() == 0


def test_rare_words_have_the_tokens_of_the_library(tokenizer_file):
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        lengths = token_counts.WordLengths(f.read(), {})
    for word in ("J\u030c", "J\u030c.", "Stone,", "\u0130x!"):
        assert lengths.count(word) == len(Tokenizer.from_file(tokenizer_file).encode(word, add_special_tokens=False))


def test_segmentation_without_dropout_is_that_of_the_library(odd_rows):
    from sentencepiece import SentencePieceProcessor

    path = piece_dropout.model_file()
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        coder = piece_dropout.PieceCoder(f.read(), dropout=0.0)
    texts = [r[1] for r in odd_rows if r[1] and "▁" not in r[1]] + ["  two  spaces\n\n\tand tabs  ", "x" * 500]
    for text in texts:
        assert coder.encode(text).tolist() == library.encode(text)


def test_dropout_varies_with_the_seed_and_always_decodes(spark, odd_docs, odd_rows, no_docs):
    path = piece_dropout.model_file()
    runs = {}
    for seed in (1, 1, 2):
        coded = piece_dropout.encode(odd_docs, path, dropout=0.3, seed=seed)
        rows = coded.collect()
        assert all(r.lossless for r in rows)
        runs.setdefault(seed, []).append(Counter((r.doc_id, tuple(r.token_ids)) for r in rows))
    assert runs[1][0] == runs[1][1] != runs[2][0]
    back = piece_dropout.decode(piece_dropout.encode(odd_docs, path), path).collect()
    assert Counter(map(tuple, back)) == Counter((r[0], r[1] or "") for r in odd_rows)
    assert piece_dropout.encode(no_docs, path).count() == 0


def test_every_occurrence_of_a_word_is_cut_on_its_own(spark):
    path = piece_dropout.model_file()
    with open(path, "rb") as f:
        coder = piece_dropout.PieceCoder(f.read())
    cuts = Counter(coder.encode("government", key).tobytes() for key in range(4000))
    draw = random.Random(5)
    plain = Counter(coder.segment(" government", tuple(i for i in range(40) if draw.random() < 0.1))[0] for _ in range(4000))
    assert len(cuts) > 4 and all(abs(cuts[c] - plain[c]) < 160 for c in cuts | plain)
    text = "government " * 300
    rows = spark.createDataFrame([(1, text, 1), (1, text, 2)], "doc_id int, text string, copy int")
    a, b = (r.token_ids for r in piece_dropout.encode(rows, path, copy_col="copy").collect())
    assert a != b and coder.decode(a) == coder.decode(b) == text


def test_words_are_merged_side_by_side_as_they_would_be_alone(monkeypatch):
    with open(piece_dropout.model_file(), "rb") as f:
        coder = piece_dropout.PieceCoder(f.read(), dropout=0.3)
    texts = [invented(i, 400) + "\n  \U0001f600 ländliches" for i in range(20)] + ["", "\n", " x"]
    alone = [coder.encode(text, key).tolist() for key, text in enumerate(texts)]
    with monkeypatch.context() as m:
        # Merging one word at a time takes several times as long.
        m.setattr(coder, "merge", None)
        together = coder.encode_together(texts, range(len(texts)))
    assert [ids.tolist() for ids in together] == alone
    assert [coder.decode(ids) for ids in alone] == texts
    # A word longer than the arrays is merged alone, with the same skips.
    word = "government" * 6
    short = coder.encode(word, 5).tolist()
    monkeypatch.setattr(piece_dropout, "SHORT", 10)
    assert coder.encode(word, 5).tolist() == short


def test_chats_read_back_exactly(spark):
    # Made-up turns with control strings, faked marks, escapes, nulls, repeated rows and neighbours of one role.
    tricky = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system<|im_sep|>x", "<\\|im_end|> <\\\\s> [\\INST] <<SYS>> <", "|im_end|>", "\\", None, "", "<", "\ufeff\U0001f600 e\u0301"]
    turns = [(1, i, ["user", "assistant", "assistant", None][i % 4], t) for i, t in enumerate(tricky * 3)]
    turns += [(2, None, "assistant", "a"), (2, 0, "assistant", "b"), (2, 0, "assistant", "b"), (None, 1, "user", "q")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_format.chat_digests(rows).collect()}
    for conv in (1, 2, None):
        own = [(r[2] or "", r[3] or "") for r in turns if r[0] == conv]
        told, loss = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    merged = chat_format.format_chats(rows).where("conv_id = 2").first().formatted
    assert merged == "<|im_start|>assistant<|im_sep|>a<|im_next|>b<|im_next|>b<|im_end|>"
    assert chat_format.chat_digests(rows.limit(0)).count() == 0


# A made-up page with unclosed tags, references, hidden parts and comments around its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="home page">
<header><p>Site name</p></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">Accept</div>
<article><header><h1>Fish &amp; chips&nbsp;</h1></header><p>First <b>bold <br> line<p>Second
line&#33;</p><aside>Aside</aside><div class="ad">Buy</div><form><p>Mail</p></form><table><tr><td>a<td>b</table>tail
<section id="comments"><p>Nice post</p></section></article><footer>&copy; me</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, "http://a.example/x", PAGE), (2, None, None), (3, "nonsense", ""), (3, "nonsense", "<p>a<p>b</b></p></div>c <"), (4, "http://a.example/y", "<div>" * 3000 + "deep")]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert Counter((r.page_id, r.text) for r in got) == Counter(
        [(1, "Fish & chips\nFirst bold line\nSecond line!\na\nb\ntail"), (2, ""), (3, ""), (3, "a\nb\nc <"), (4, "deep")]
    )
    assert page_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_text_that_stays_the_same_across_a_host_is_template(spark):
    def page(i, host):
        extra = f"<ul><li>{invented(i, 3)}</ul>" if i % 3 else ""
        return (i, f"https://{host}/{i}", f"<div class=top>Welcome to us</div>{extra}<div class=body><p>{invented(i, 30)}<p>Read more</div>")

    pages = [page(i, "big.example") for i in range(30)] + [page(i, "small.example") for i in range(30, 35)]
    pages += [(i, "https://copies.example/", page(99, "copies.example")[2]) for i in range(40, 80)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[3] == invented(3, 30) and got[4] == f"{invented(4, 3)}\n{invented(4, 30)}"
    assert got[33] == f"{invented(33, 30)}" and got[34] == f"{invented(34, 3)}\n{invented(34, 30)}"
    assert got[50].endswith("Read more")


def test_class_words_and_cards_do_not_hide_the_main_text(spark):
    # Made-up pages whose main text stands in elements with class words of side matter.
    def body(i):
        card = f"<article><h2>{invented(i + 500, 4)}</h2></article>"
        side = f'<div class="sidebar">{invented(i + 600, 5)}</div>'
        return {
            "wrapped.example": f'<div class="content has-sidebar"><p>{invented(i, 40)}</p>{side}</div>',
            "tagged.example": f'<article class="post tag-social"><p>{invented(i, 40)}</p>{side}</article>',
            "form.example": f"<form><p>{invented(i, 40)}</p>{side}</form>",
            "cards.example": f"<div><p>{invented(i, 40)}</p></div>{card}",
            "inline.example": f'<p>{invented(i, 40)} <a class="share">Share {i}</a> end</p>',
        }

    rows = [(f"{host}/{i}", f"https://{host}/{i}", html) for n in range(3) for i in [n + 1] for host, html in body(i).items()]
    rows += [("alone", "https://alone.example/", body(9)["wrapped.example"])]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    for host in ("wrapped", "tagged", "form"):
        assert [got[f"{host}.example/{i}"] for i in (1, 2, 3)] == [invented(i, 40) for i in (1, 2, 3)]
    assert got["alone"] == invented(9, 40)
    assert got["cards.example/2"].startswith(invented(2, 40)) and got["inline.example/2"] == f"{invented(2, 40)} end"


def test_two_pages_show_the_template_and_near_copies_do_not(spark):
    def page(i, note=""):
        return f"<title>{i}</title><div>Our menu</div><p>{invented(i, 30)}</p><p>{invented(i + 50, 30)}</p><div>{note}</div><div>All rights</div>"

    rows = [(1, "https://two.example/1", page(1)), (2, "https://two.example/2", page(2))]
    rows += [(3, "https://near.example/1", page(3, "Monday")), (4, "https://near.example/2", page(3, "Tuesday"))]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[1] == f"{invented(1, 30)}\n{invented(51, 30)}" and got[2] == f"{invented(2, 30)}\n{invented(52, 30)}"
    assert invented(3, 30) in got[3] and invented(53, 30) in got[4]


def test_classifier_learns_from_the_training_part_only(spark, odd_docs, no_docs):
    # Made-up junk: good texts with symbols after many words.
    good = [(i, invented(i, 40 + i % 50), 1) for i in range(600)]
    junk = [(i, " ".join(w + "$$" * (j % 2) for j, w in enumerate(invented(i, 40 + i % 50).split())), 0) for i in range(600, 1000)]
    rows = spark.createDataFrame(good + junk, "doc_id bigint, text string, quality int")
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "quality")
    machine = quality_fm.train(docs, labels)
    scored = quality_fm.with_scores(rows, machine).where(quality_fm.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 200 and sum((r.score >= 0.7) == (r.quality == 1) for r in scored) >= 0.98 * len(scored)
    flipped = labels.withColumn("quality", F.when(quality_fm.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert (quality_fm.train(docs, flipped).table == machine.table).all()
    odd = quality_fm.with_scores(odd_docs, machine).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_fm.with_scores(no_docs, quality_fm.train(no_docs, labels)).count() == 0


def test_linear_time_score_equals_the_sum_over_all_pairs():
    import numpy as np

    machine = quality_fm.FactorisationMachine(50, rank=3)
    machine.table[:, 0] = np.linspace(-1, 1, 50)
    at, value = np.array([1, 7, 30, 44]), np.array([0.5, 1.0, 2.0, 0.1], np.float32)
    pairs = sum(value[i] * value[j] * (machine.table[at[i], 1:] @ machine.table[at[j], 1:]) for i in range(4) for j in range(i))
    want = float(machine.table[at, 0] @ value + pairs)
    assert machine.margins(at, value, np.zeros(1, np.int64))[0][0] == pytest.approx(want, rel=1e-5)


def extracted(spark, pages):
    return {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}


def test_comment_sections_go_however_long_they_are(spark):
    # Made-up pages whose comments outweigh the article many times over.
    texts = {i: invented(i, 30) for i in range(6)}
    pages = [(i, "http://c.example/", f"<h1>{invented(i + 50, 4)}</h1><div><p>{t}</div><div id=comments>" + "".join(f"<p>{invented(100 * i + j, 60)}" for j in range(1, 9)) + "</div>") for i, t in texts.items()]
    assert extracted(spark, pages) == {i: f"{invented(i + 50, 4)}\n{t}" for i, t in texts.items()}
    # An article is kept if the page itself is marked for comments.
    open_pages = [(i, "http://o.example/", f"<h1>{invented(i + 50, 4)}</h1><div class='post comments-open'><p>{t}</div>") for i, t in texts.items()]
    assert extracted(spark, open_pages) == {i: f"{invented(i + 50, 4)}\n{t}" for i, t in texts.items()}


def test_a_headline_shared_by_two_articles_stays(spark):
    for n in (2, 3):
        bodies = [f"{invented(1, 6)}\n{invented(2, 8)}\n{invented(10 + i, 40)}" for i in range(2)] + [f"{invented(90, 6)}\n{invented(91, 8)}\n{invented(92, 40)}"][: n - 2]
        pages = [(i, "http://t.example/", "<div>Start page</div><h1>{}</h1><p>{}<p>{}".format(*b.split("\n"))) for i, b in enumerate(bodies)]
        assert extracted(spark, pages) == dict(enumerate(bodies))


def test_near_copies_keep_their_text_on_hosts_of_any_size(spark):
    # Pages of a host share 15 paragraphs and differ in the longest one.
    shared = [invented(i, 20) for i in range(15)]
    sizes = (3, 19, 20, 60)
    pages = [(100 * n + i, f"http://h{n}.example/", "<p>" + "<p>".join([*shared, invented(100 * n + i, 60)])) for n in sizes for i in range(n)]
    assert extracted(spark, pages) == {i: "\n".join([*shared, invented(i, 60)]) for i, _, _ in pages}


def test_near_copies_are_those_of_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    pages = []
    for group in range(40):
        texts = [invented(1000 * group + i, draw.randint(5, 40)) for i in range(12)]
        for copy in range(draw.choice([1, 1, 2, 5, 30])):
            own = [invented(10**6 + 1000 * group + copy, 9), *texts[1:]] if copy else texts
            pages.append((f"{group % 3}.example", group % 2, ["Menu", "All rights reserved", *own]))
    sets = [(host, title, {t: len(t) for t in texts}) for host, title, texts in pages]
    leader = []
    for i, (host, title, a) in enumerate(sets):
        near = (
            j for j, (other, named, b) in enumerate(sets[:i])
            if other == host and 2 * sum(a[t] for t in a.keys() & b.keys()) > (0.5 if named == title else 0.9) * (sum(a.values()) + sum(b.values()))
        )
        leader.append(next((leader[j] for j in near), i))
    rows = [(i, host, title, str(leader[i]), [(0, t, False, True) for t in texts]) for i, (host, title, texts) in enumerate(pages)]
    kind = "row bigint, host string, title bigint, shape string, blocks array<struct<node:int,text:string,heading:boolean,prose:boolean>>"
    kept = page_text.separate_pages(spark.createDataFrame(rows, kind)).collect()
    assert sorted(r["shape"] for r in kept) == sorted(map(str, set(leader)))
