"""Main text of web pages by wrapper induction.

The element trees of a host's pages are aligned by simple tree matching into
one tree, the wrapper. Each text block then sits in a slot of the wrapper, and
counting over all pages of the host shows what a slot holds: text that stays
the same from page to page is template, text that varies is content.

A tag, role or class that says menu, footer, advert, comment and the like is
evidence against an element. It is left out, unless on most pages that have it
it holds most of the text that varies. Likewise an article element that holds
most of what is left is the whole content, and teaser cards are not.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import read_table, settle

# A block is template if this many pages of the host that are not near copies, and this share of them, have it in its slot.
MIN_PAGES = 2
MIN_SHARE = 0.6
# Headings, paragraphs and text inside an article are template only from this many pages on: two articles may share a headline.
MIN_PROSE_PAGES = 3
# Text of this length before a comment section shows that the article stands outside it.
MIN_LEAD = 40
# Near copies share over SAME_TITLE of their text under one title, or over OTHER_TITLE of it under two.
SAME_TITLE, OTHER_TITLE = 0.5, 0.9
# Equal pages are told apart by a number below this.
PLACE_ROWS = 2**20
# Elements nested deeper count as children of the element at this depth in the tree (their text is kept).
MAX_DEPTH = 60
PARTS = 64

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# Elements that show no text of their own.
HIDDEN = set("head title script style template noscript button select textarea iframe object svg canvas audio video".split())
# Tags, roles and words in a class or id that mark an element as something other than the article.
ASIDE_TAGS = set("nav footer aside form dialog menu".split())
ASIDE_ROLES = set("navigation banner complementary contentinfo search dialog alert".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notices newsletter subscribe "
    "subscription comment comments respond disqus share sharing social related popup modal login signup widget".split()
)
COMMENT_NAMES = set("comment comments respond disqus".split())
HEADER_NAMES = {"header", "topbar"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open element of the second set, if it is nearer than any of the third.
IMPLIED_ENDS = [
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"tr"}, {"tr"}, {"table", "tbody", "thead", "tfoot"}),
    ({"td", "th", "tr"}, {"td", "th"}, {"tr", "table"}),
]


class PageTree(HTMLParser):
    """Text blocks of a page and its element tree, in which equal siblings are one node.

    Labels of elements marked as something other than the article start with
    "!", those of comment sections with "!!".
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root: dict = {"label": "", "children": {}}
        # Open elements: tag, node, whether hidden, whether inside an article.
        self.open: list[tuple[str, dict, bool, bool]] = [("", self.root, False, False)]
        self.text: list[tuple[dict, bool, str]] = []
        self.blocks: list[tuple[dict, str, bool]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        """Ends a block; marked elements inside its sentences become blocks after it."""
        runs: dict[int, tuple[dict, bool, list[str]]] = {}
        for node, inside, data in self.text:
            runs.setdefault(id(node), (node, inside, []))[2].append(data)
        self.text = []
        for node, inside, data in runs.values():
            if text := " ".join("".join(data).split()):
                self.blocks.append((node, text, inside))

    def close_to(self, at: int) -> None:
        self.end_block()
        del self.open[at:]

    def nearest(self, tags: set[str], stop: set[str]) -> int:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                return at
            if self.open[at][0] in stop:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        named = dict(attrs)
        names = re.findall(r"[a-z]+", f"{named.get('class') or ''} {named.get('id') or ''}".lower())
        _, parent, hidden, inside = self.open[-1]
        shut = tag in HIDDEN or "hidden" in named
        aside = tag in ASIDE_TAGS or named.get("role") in ASIDE_ROLES or not ASIDE_NAMES.isdisjoint(names)
        aside = aside or (not inside and (tag == "header" or not HEADER_NAMES.isdisjoint(names)))
        if tag in ("html", "body", "main"):
            shut = aside = False
        if tag in INLINE and not (shut or aside):
            return
        if tag not in INLINE:
            self.end_block()
            if at := self.nearest({"p"}, {"table", "button", "object", "td", "th"}):
                self.close_to(at)
            for starts, ended, stop in IMPLIED_ENDS:
                if tag in starts and (at := self.nearest(ended, stop)):
                    self.close_to(at)
            _, parent, hidden, inside = self.open[-1]
        comments = aside and not COMMENT_NAMES.isdisjoint(names)
        label = "!" * (aside + comments) + ".".join([tag, *sorted(set(names))])
        if len(self.open) < MAX_DEPTH or (aside and not parent["label"].startswith("!")):
            parent = parent["children"].setdefault(label, {"label": label, "children": {}})
        self.open.append((tag, parent, hidden or shut, inside or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                if tag in INLINE:
                    del self.open[at:]
                else:
                    self.close_to(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        _, node, hidden, inside = self.open[-1]
        if not hidden:
            self.text.append((node, inside, data))


def parse_page(html: str | None) -> dict:
    """The tree of a page as a JSON string and its blocks.

    A block is (node, text, whether in an article, whether a heading, whether prose).
    """
    page = PageTree(html or "")
    numbers: dict[int, int] = {}

    def plain(node: dict) -> list:
        numbers[id(node)] = len(numbers)
        return [node["label"], [plain(c) for c in node["children"].values()]]

    shape = json.dumps(plain(page.root), separators=(",", ":"), ensure_ascii=False)
    blocks = []
    for node, text, inside in page.blocks:
        tag = node["label"].lstrip("!").split(".")[0]
        heading = tag in HEADINGS
        blocks.append({"node": numbers[id(node)], "text": text, "inside": inside, "heading": heading, "prose": inside or heading or tag == "p"})
    return {"shape": shape, "blocks": blocks}


def align(a: list, b: list, known: dict) -> tuple[int, list]:
    """Simple tree matching: the most nodes two trees can share in order.

    Returns their number and the pairs of children that reach it, in which a
    child without partner stands beside None.
    """
    if (id(a), id(b)) in known:
        return known[id(a), id(b)]
    if a[0] != b[0]:
        return 0, []
    rows, cols = a[1], b[1]
    best = [[0] * (len(cols) + 1) for _ in range(len(rows) + 1)]
    for i, x in enumerate(rows):
        for j, y in enumerate(cols):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + align(x, y, known)[0])
    pairs, i, j = [], len(rows), len(cols)
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((rows[i], None))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            pairs.append((None, cols[j]))
        else:
            i, j = i - 1, j - 1
            pairs.append((rows[i], cols[j]))
    known[id(a), id(b)] = found = 1 + best[-1][-1], pairs[::-1]
    return found


def merge(a: list, b: list, known: dict) -> list:
    """One tree with the nodes of both, shared ones once."""
    return [a[0], [merge(x, y, known) if x and y else x or y for x, y in align(a, b, known)[1]]]


def slots(shape: list, wrapper: list) -> list[int]:
    """The wrapper's node for each node of a page's tree, both numbered from the top; -1 without partner."""
    numbers: dict[int, int] = {}

    def number(node: list) -> None:
        numbers[id(node)] = len(numbers)
        for c in node[1]:
            number(c)

    number(wrapper)
    known: dict = {}
    found: list[int] = []

    def walk(node: list, other: list | None) -> None:
        found.append(numbers[id(other)] if other else -1)
        partner = {id(x): y for x, y in align(node, other, known)[1] if x} if other else {}
        for c in node[1]:
            walk(c, partner.get(id(c)))

    walk(shape, wrapper)
    return found


def asides(shape: list) -> list[dict]:
    """The first and last node in each marked element of a page's tree, numbered from the top, and whether it holds comments."""
    found: list[dict] = []

    def walk(node: list, first: int) -> int:
        last = first
        for c in node[1]:
            last = walk(c, last + 1)
        if node[0].startswith("!"):
            found.append({"first": first, "last": last, "comments": node[0].startswith("!!")})
        return last

    walk(shape, 0)
    return found


def merge_shapes(shapes: pd.DataFrame) -> pd.DataFrame:
    """One row (host, part, shape) with the merged tree of all rows."""
    trees = map(json.loads, sorted(shapes["shape"]))
    wrapper = next(trees)
    for tree in trees:
        wrapper = merge(wrapper, tree, {})
    text = json.dumps(wrapper, separators=(",", ":"), ensure_ascii=False)
    return pd.DataFrame({"host": [shapes["host"].iloc[0]], "part": [0], "shape": [text]})


def host_slots(shapes: DataFrame) -> DataFrame:
    """(host, shape, slots, asides) for the distinct shapes (host, shape) of each host.

    Shapes are merged in PARTS parts per host and the results once more, so a
    host with very many shapes is spread over tasks.
    """
    form = "host string, part int, shape string"
    parts = shapes.withColumn("part", F.pmod(F.xxhash64("shape"), F.lit(PARTS)).cast("int"))
    merged = parts.groupBy("host", "part").applyInPandas(merge_shapes, form)
    wrappers = merged.groupBy("host").applyInPandas(merge_shapes, form).select("host", F.col("shape").alias("wrapper"))

    kind = pa.struct([("slots", pa.list_(pa.int32())), ("asides", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("comments", pa.bool_())])))])

    @F.arrow_udf("struct<slots:array<int>,asides:array<struct<first:int,last:int,comments:boolean>>>")
    def place(shape: pa.Array, wrapper: pa.Array) -> pa.Array:
        pairs = ((json.loads(s), json.loads(w)) for s, w in zip(shape.to_pylist(), wrapper.to_pylist()))
        return pa.array(({"slots": slots(s, w), "asides": asides(s)} for s, w in pairs), kind)

    return shapes.join(wrappers, "host").select("host", "shape", place("shape", "wrapper").alias("at")).select("host", "shape", "at.*")


def separate_pages(read: DataFrame) -> DataFrame:
    """(host, shape, blocks) of the pages of each host, near copies once.

    Blocks are (node, text hash, size, heading, prose). Every text counts for the
    first page of the host that has it, in an order given by hashes of the pages.
    A page is a near copy if it shares enough text with one such page. So each
    page is held against few others, and by the same rule on hosts of any size.
    """
    hashed = F.transform(
        "blocks",
        lambda b: F.struct(
            b["node"].alias("node"), F.xxhash64(b["text"]).alias("text"), F.length(b["text"]).alias("size"), b["heading"].alias("heading"), b["prose"].alias("prose")
        ),
    )
    pages = read.where(F.size("blocks") > 0).select("row", "host", "title", "shape", hashed.alias("blocks"))
    # A page's place in the order: a hash of its content, with the last bits from its row, so equal pages differ.
    content, number = F.xxhash64("title", "blocks"), F.xxhash64("row")
    place = content.bitwiseAND(F.lit(-PLACE_ROWS)).bitwiseOR(number.bitwiseAND(F.lit(PLACE_ROWS - 1)))
    texts = pages.select("row", "host", "title", place.alias("place"), F.array_distinct(F.transform("blocks", lambda b: F.struct(b["text"], b["size"]))).alias("texts"))
    found = texts.select("row", "place", "host", F.explode("texts").alias("at")).select("row", "place", F.xxhash64("host", "at.text").alias("text"), "at.size")
    first = found.groupBy("text").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("text", "first")
    shared = found.select("row", "text", "size").join(first, "text").groupBy("row", "first").agg(F.sum("size").alias("shared"))
    own = texts.select("row", "place", "title", size_of(F.col("texts"), lambda t: t["size"]).alias("total"))
    other = own.select(F.col("place").alias("first"), F.col("title").alias("first_title"), F.col("total").alias("first_total"))
    limit = F.when(F.col("title") == F.col("first_title"), SAME_TITLE).otherwise(OTHER_TITLE)
    pairs = shared.join(own, "row").where("place != first").join(other, "first")
    near = pairs.where(2 * F.col("shared") > limit * (F.col("total") + F.col("first_total"))).select("row").distinct()
    return settle(pages.join(near, "row", "left_anti").select("host", "shape", "blocks"), "separate-pages")


def size_of(blocks: Column, size: Callable[[Column], Column]) -> Column:
    """Characters in an array of blocks."""
    return F.aggregate(blocks, F.lit(0), lambda total, b: total + size(b))


def within(block: Column, aside: Column) -> Column:
    return block["node"].between(aside["first"], aside["last"])


def extract_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The main text of every page.

    Returns page_id, url and text. Blocks are joined by line feeds in page
    order; white space inside a block is one space. Null or empty html gives
    an empty text. Pages without a host form one host. Near copies of a page
    count once when templates are found, so repeated pages keep their text.
    """
    flags = ["inside", "heading", "prose"]
    block = pa.struct([("node", pa.int32()), ("text", pa.string()), *[(f, pa.bool_()) for f in flags]])
    kind = pa.struct([("shape", pa.string()), ("blocks", pa.list_(block))])

    @F.arrow_udf("struct<shape:string,blocks:array<struct<node:int,text:string,inside:boolean,heading:boolean,prose:boolean>>>")
    def parsed(html: pa.Array) -> pa.Array:
        return pa.array((parse_page(h.as_py()) for h in html), kind)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url_col}`"), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#:]*)", 1))
    title = F.xxhash64(F.regexp_extract(F.coalesce(F.col(f"`{html_col}`"), F.lit("")), r"(?i)<title[^>]*>([^<]*)", 1))
    read = settle(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(f"`{id_col}`").alias("page_id"),
            F.col(f"`{url_col}`").alias("url"),
            host.alias("host"),
            title.alias("title"),
            parsed(f"`{html_col}`").alias("page"),
        ).select("row", "page_id", "url", "host", "title", "page.shape", "page.blocks"),
        "parsed-pages",
        compression="zstd",
    )
    places = settle(host_slots(read.select("host", "shape").distinct()), "page-slots")
    separate = separate_pages(read)
    sizes = separate.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages")).where(F.col("n_pages") >= min_pages)
    filled = separate.join(places, ["host", "shape"]).select(
        "host",
        F.explode(
            F.array_distinct(F.transform("blocks", lambda b: F.struct(F.struct(F.get("slots", b["node"]).alias("slot"), b["text"].alias("text")).alias("at"), b["prose"].alias("prose"))))
        ).alias("found"),
    ).select("host", "found.*")
    needed = F.when(F.col("prose"), max(min_pages, MIN_PROSE_PAGES)).otherwise(min_pages)
    template = (
        filled.groupBy("host", "at").agg(F.count(F.lit(1)).alias("n"), F.max("prose").alias("prose")).where(F.col("n") >= needed)
        .join(sizes, "host").where(F.col("n") >= min_share * F.col("n_pages"))
        .groupBy("host").agg(F.collect_list("at").alias("template"))
    )
    template = settle(template, "page-templates")

    def varying(text: Callable[[Column], Column]) -> Column:
        """The blocks that are not template; ``text`` gives the hash of a block's text."""
        same = lambda b: F.array_contains("template", F.struct(F.get("slots", b["node"]).alias("slot"), text(b).alias("text")))
        return F.when(F.col("template").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b: ~same(b)))

    # Marked elements that hold most of the varying text on most pages that have them. Comments may be longer than their
    # article, so a comment section with text before it is never one of these.
    judged = separate.join(places, ["host", "shape"]).join(template, "host", "left").withColumn("blocks", varying(lambda b: b["text"]))
    held = F.transform(
        "asides",
        lambda a: F.struct(
            F.get("slots", a["first"]).alias("slot"),
            size_of(F.filter("blocks", lambda b: within(b, a)), lambda b: b["size"]).alias("size"),
            (a["comments"] & F.exists("blocks", lambda b: (b["node"] < a["first"]) & ~b["heading"] & (b["size"] >= MIN_LEAD))).alias("after"),
        ),
    )
    main = (
        judged.select("host", size_of(F.col("blocks"), lambda b: b["size"]).alias("total"), F.explode(held).alias("aside")).where("aside.size > 0")
        .groupBy("host", "aside.slot").agg(F.avg((~F.col("aside.after") & (2 * F.col("aside.size") > F.col("total"))).cast("int")).alias("share")).where("share > 0.5")
        .groupBy("host").agg(F.collect_list("slot").alias("main"))
    )
    main = settle(main, "main-elements")
    left_out = F.filter("asides", lambda a: ~F.coalesce(F.array_contains("main", F.get("slots", a["first"])), F.lit(False)))
    rules = places.join(template, "host", "left").join(main, "host", "left").select("host", "shape", "slots", "template", left_out.alias("asides"))
    rules = settle(rules, "page-rules")
    shown = read.join(rules, ["host", "shape"], "left").select(
        "page_id", "url", F.filter(varying(lambda b: F.xxhash64(b["text"])), lambda b: ~F.exists("asides", lambda a: within(b, a))).alias("blocks")
    )
    article = F.filter("blocks", lambda b: b["inside"])
    length = lambda b: F.length(b["text"])
    content = F.when(2 * size_of(article, length) > size_of(F.col("blocks"), length), article).otherwise(F.col("blocks"))
    return shown.select("page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length in code points."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
