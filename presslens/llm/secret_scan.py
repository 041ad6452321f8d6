"""Secrets in texts, by known forms and by how little compression can explain them.

Assignments to names such as password or token, access keys and long
hexadecimal strings are found by pattern. Other strings are candidates when
they follow a sensitive word. Each is compressed once behind the text that
surrounds it, with a dictionary of the corpus's frequent identifiers loaded
first. The bytes it adds are its novelty: words, paths and names seen before
cost little, random characters cost nearly their own length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import frequent_items, read_table

# Patterns whose matches count when the named group has the given length.
KNOWN = {
    "assign": (r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Words after which a string may be a secret.
SENSITIVE = r"(?ai:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|bearer|authorization|signature|api[_ -]?key|(?:access|private|account|encryption)[_ -]?key)"
# A candidate begins at most this many characters after the word, on the same line.
REACH = 40
CANDIDATE = r"[A-Za-z0-9+/_.=~!@#$%^&*-]{12,}"
# Text on each side of a candidate that it is compressed behind.
SURROUNDINGS = 400
# Compressed bytes per character from which a candidate is reported.
NOVELTY = 0.7
# Frequent identifiers in the dictionary, their least length, and the counters of the sketch that finds them.
IDENTIFIERS = 8000
IDENTIFIER_CHARS = 4
SKETCH_ITEMS = 65_536
LEVEL = 3


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the known forms, leftmost and without overlaps within a kind."""
    spans = []
    for kind, (pattern, group, least) in KNOWN.items():
        spans += [(*m.span(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return spans


class Novelty:
    """Marginal compressed size of a string behind its surroundings and an identifier dictionary."""

    def __init__(self, identifiers: list[str]):
        # The end of a dictionary is the cheapest to refer to, so frequent identifiers go last.
        words = " ".join(reversed(identifiers)).encode()
        primed = {}
        if len(words) >= 8:
            primed["dict_data"] = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed["dict_data"].precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, **primed)

    def added_bytes(self, around: str, found: str) -> int:
        return len(self.compressor.compress((around + found).encode())) - len(self.compressor.compress(around.encode()))

    def spans(self, text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
        """Candidates in sensitive places that overlap no known span and that nothing around them explains."""
        end = 0
        for word in re.finditer(SENSITIVE, text):
            line = text.find("\n", word.end(), word.end() + REACH)
            last = line if line >= 0 else word.end() + REACH
            m = re.compile(CANDIDATE).search(text, max(word.end(), end))
            if not m or m.start() > last or not mixed(m[0]) or any(a < m.end() and m.start() < b for a, b, _ in known):
                continue
            end = m.end()
            around = text[max(0, m.start() - SURROUNDINGS) : m.start()]
            around = text[m.end() : m.end() + SURROUNDINGS] + "\n" + around
            if self.added_bytes(around, m[0]) >= NOVELTY * len(m[0]):
                yield (*m.span(), "novel")


def mixed(found: str) -> bool:
    """Whether a string has letters and also digits or capitals inside, as generated secrets do."""
    letters = re.search("[A-Za-z]", found)
    return bool(letters and re.search("[0-9]|[a-z][A-Z]", found))


def frequent_identifiers(docs: DataFrame, text_col: str, n: int = IDENTIFIERS) -> list[str]:
    """The most frequent runs of letters of all texts, most frequent first; a list of bounded size."""
    parts = F.split(F.col(f"`{text_col}`"), "[^A-Za-z]+")
    names = docs.select(F.explode(parts).alias("name")).where(F.length("name").between(IDENTIFIER_CHARS, 32))
    found = frequent_items(names, n, SKETCH_ITEMS).collect()
    return [r["item"] for r in sorted(found, key=lambda r: (-r["count"], r["item"]))]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Suspected secrets of every whole text.

    Returns doc_id and spans, an array of (start, end, kind) in code points,
    end exclusive, by start. Kinds are assign, access and hex for the known
    forms, and novel for other strings after a sensitive word. Null and empty
    texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_identifiers(docs, text_col))
    order = [*KNOWN, "novel"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = Novelty(shared.value)
        for texts in batches:
            rows = []
            for t in texts:
                text = t.as_py() or ""
                known = known_spans(text)
                found = sorted([*known, *novelty.spans(text, known)], key=lambda s: (s[0], order.index(s[2])))
                rows.append([{"start": a, "end": b, "kind": kind} for a, b, kind in found])
            yield pa.array(rows, pa.list_(span))

    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), scan(f"`{text_col}`").alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each known form in every document, and where all suspected ones lie."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *map(number, KNOWN), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
