"""Fill-in-the-middle documents, cut at any unit through a tree of block counts.

A text is divided into fixed blocks of bytes. A Fenwick tree over the blocks
holds how many units and how many code points begin in each, so the block of
the k-th unit is found by halving steps, and only that block is read to place
the cut. Spark then puts the parts together in the order a model is to learn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import read_table

BLOCK = 1024
SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """True at each byte that begins a unit: a character, a word with the space after it, or a line."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    after = SPACES[data[:-1]] & ~SPACES[data[1:]] if unit == "word" else data[:-1] == ord("\n")
    return np.concatenate([np.ones(min(len(data), 1), bool), after])


class BlockTree:
    """Units and code points of a UTF-8 text, counted by block in a Fenwick tree."""

    def __init__(self, text: bytes, unit: str = "character", block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        self.block = block
        self.starts = unit_starts(data, unit)
        self.chars = unit_starts(data, "character")
        edges = np.arange(0, len(data), block)
        self.size = len(edges)
        sums = np.zeros((self.size + 1, 2), np.int64)
        if self.size:
            counts = [np.add.reduceat(marks, edges, dtype=np.int64) for marks in (self.starts, self.chars)]
            sums[1:] = np.cumsum(counts, axis=1).T
        node = np.arange(self.size + 1)
        self.tree = (sums - sums[node & (node - 1)]).tolist()
        self.n_units, self.n_chars = sums[-1].tolist()

    def chars_before(self, k: int) -> int:
        """Code points before unit ``k``, counted from 0; all of them if there are only k units."""
        at = units = chars = 0
        step = 1 << self.size.bit_length()
        while step := step >> 1:
            if at + step <= self.size and units + self.tree[at + step][0] <= k:
                at += step
                units += self.tree[at][0]
                chars += self.tree[at][1]
        if at == self.size:
            return chars
        here = slice(at * self.block, (at + 1) * self.block)
        cut = int(np.flatnonzero(self.starts[here])[k - units])
        return chars + int(self.chars[here][:cut].sum())


def cut_points(unit: str):
    """A column function of (text, a, b): number of units, and code points before the two drawn cuts."""

    @F.arrow_udf("struct<n:bigint,first:bigint,second:bigint>")
    def cut(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for text, x, y in zip(texts, a.to_pylist(), b.to_pylist()):
            tree = BlockTree(text.as_py(), unit)
            cuts = sorted((x % (tree.n_units + 1), y % (tree.n_units + 1)))
            found.append((tree.n_units, *map(tree.chars_before, cuts)))
        columns = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])

    return cut


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    unit: str = "character",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document with two drawn cuts, its middle moved to the end.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output.
    Form psm gives prefix, suffix, middle; spm starts with the suffix; plain
    leaves the text as it is, as for texts that are empty or hold one of the
    three marks, and has no cuts. ``unit`` is character, word or line. Null
    texts are empty. Cuts and form depend on seed and id alone, so equal ids
    draw alike; a null id draws as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (h[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        text.alias("text"),
        form.alias("form"),
        cut_points(unit)(text.cast("binary"), h[0], h[1]).alias("cut"),
    )
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    tail = [F.lit(MIDDLE), middle]
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, *tail))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, *tail))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "<[PSM]>")
    a, b, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(a, middle, b)).otherwise(F.concat(b, middle, a))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document prepared for filling in its middle."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
