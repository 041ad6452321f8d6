"""Token counts with a broadcast table of frequent words in front of the tokenizer.

The tokenizer never joins characters across white space, so the tokens of a
text are the sum over its words. The lengths of the most frequent words are
computed once and broadcast; other words are encoded where they occur and
remembered by the Python worker, in lower case and without marks at their end,
as the tokenizer treats them. No word is ever shuffled.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import frequent_items, read_table, words_of

# Words in the broadcast table, and the counters of the sketch that finds them.
FREQUENT_WORDS = 20_000
SKETCH_ITEMS = 65_536
# Words that a worker remembers before it starts afresh, which bounds its memory.
CACHE_WORDS = 1_500_000
MAX_TOKENS = 2048


# Marks that the tokenizer always parts from a letter or digit before them.
MARKS = b".,;:!?$%&*#"


def word_parts(word: bytes) -> tuple[bytes, ...]:
    """A word in lower case and the marks at its end, which have the same tokens apart.

    Words that may hold a special token, whose case counts, stay as they are, and
    so do words beyond ASCII: the tokenizer composes characters before it
    lower-cases them, which can give other tokens than the reverse.
    """
    if b"<|" in word or not word.isascii():
        return (word,)
    word = word.lower()
    stem = word.rstrip(MARKS)
    if len(stem) < len(word) and stem[-1:].isalnum():
        return stem, word[len(stem) :]
    return (word,)


class WordLengths:
    """Token counts of texts, word by word, with a table that grows as words are met."""

    def __init__(self, tokenizer_json: str, known: dict[bytes, int], cache_words: int = CACHE_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known, self.cache_words = known, cache_words
        self.lengths = dict(known)

    def learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.lengths.update(zip(words, map(len, found)))

    def count(self, text: str | None) -> int:
        words = (text or "").encode().split()
        found = list(map(self.lengths.get, words))
        total = sum(filter(None, found))
        if None in found:
            parts = [p for w, n in zip(words, found) if n is None for p in word_parts(w)]
            if len(self.lengths) > self.cache_words + len(self.known):
                self.lengths = dict(self.known)
            if new := [p for p in set(parts) if p not in self.lengths]:
                self.learn(new)
            total += sum(map(self.lengths.__getitem__, parts))
        return total


# The table of this Python worker, kept from task to task, by run.
_worker: dict[str, WordLengths] = {}


def worker_lengths(run: str, shared: Broadcast) -> WordLengths:
    if run not in _worker:
        _worker.clear()
        _worker[run] = WordLengths(*shared.value)
    return _worker[run]


def frequent_words(docs: DataFrame, text_col: str, n: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words of the corpus by a sketch: each task sends one summary of fixed size."""
    words = docs.select(F.explode(words_of(F.col(f"`{text_col}`"))).alias("word"))
    return [r["item"] for r in frequent_items(words, n, SKETCH_ITEMS).collect()]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every whole text as the tokenizer of ``tokenizer_file`` gives them.

    Returns doc_id, n_bytes, n_tokens and over_limit. No begin, end or padding
    tokens are added and nothing is cut. Null texts are empty and have none.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    table = WordLengths(model, {})
    table.learn([w.encode() for w in frequent_words(docs, text_col)])
    shared = docs.sparkSession.sparkContext.broadcast((model, table.lengths))
    run = uuid.uuid4().hex

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        lengths = worker_lengths(run, shared)
        return pa.array((lengths.count(t.as_py()) for t in texts), pa.int64())

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    counted = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents by the lower-casing word BPE in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
