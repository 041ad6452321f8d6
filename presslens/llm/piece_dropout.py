"""SentencePiece BPE with seeded merge-dropout, and its exact inverse.

Merges are taken from an agenda, best score first, and each is skipped with the
dropout rate. A hash of (seed, document, copy, place of the word) decides, so
every occurrence of a word is cut on its own, a text gets another segmentation
with each seed, reruns give the same one, and every one decodes to the text.

Thousands of words take their merges side by side: a column of an array holds
the characters of one word, and each round does the best merge of every column.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Container, Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count
from math import log
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import read_table

DROPOUT = 0.1
SEED = 17
# Characters of the texts that are encoded together; a longer text is encoded alone.
GROUP_CHARS = 1_000_000
# Units that take their merges side by side.
COLUMNS = 16384
# Units of more characters are merged one by one, with a heap.
SHORT = 64
# Multiplier and increment of the generator that draws skipped merges.
STEP, SHIFT = 6364136223846793005, 1442695040888963407
# Symbols are piece ids, and above those the code points of characters that are no piece; EDGE is beside a unit.
SYMBOL_BITS = 21
EDGE = (1 << SYMBOL_BITS) - 1
# An agenda entry holds the rank of a merge, its row and the merged piece, so the smallest entry is the next merge.
ROW_AT, RANK_AT = 32, 40
NO_MERGE = 1 << 62


class PairTable:
    """The merges of pairs of symbols: a hash table in arrays, which looks up many pairs at once."""

    def __init__(self, merges: dict[int, int]):
        self.bits = max(4, (4 * len(merges)).bit_length())
        self.keys, self.entries = np.full(1 << self.bits, -1), np.full(1 << self.bits, NO_MERGE)
        keys, entries = (np.fromiter(x, np.int64, len(merges)) for x in (merges.keys(), merges.values()))
        slots = self.slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            taken, first = np.unique(slots[free], return_index=True)
            first = free[first]
            self.keys[taken], self.entries[taken] = keys[first], entries[first]
            # The others try the next slot.
            keys, entries, slots = (np.delete(x, first) for x in (keys, entries, slots))
            slots = (slots + 1) & (len(self.keys) - 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Agenda entries, without their rows, of pairs of symbols; NO_MERGE for those that are no piece."""
        keys = (left << SYMBOL_BITS) | right
        slots = self.slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.entries[slots], NO_MERGE)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        keys, slots = keys[open_], slots[open_]
        while len(open_):
            slots = (slots + 1) & (len(self.keys) - 1)
            held = self.keys[slots]
            same = held == keys
            found[open_[same]] = self.entries[slots[same]]
            more = ~same & (held >= 0)
            open_, keys, slots = open_[more], keys[more], slots[more]
        return found


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = SEED):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.zeros(256, np.int32)
        self.piece_bytes: list[bytes] = []
        self.ids: dict[str, int] = {}
        scores: dict[str, float] = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.piece_bytes.append(bytes([value]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.piece_bytes.append(b"")
            else:
                text = piece.replace("▁", " ")
                self.ids[text], scores[text] = i, sp.get_score(i)
                self.piece_bytes.append(text.encode())
        # Pieces of several characters by score; equal scores share a rank, so the leftmost merges first.
        places = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {text: places[score] for text, score in scores.items() if len(text) > 1}
        self.n_pieces = len(self.piece_bytes)
        self.symbols = np.arange(self.n_pieces, self.n_pieces + 0x110000, dtype=np.int32)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        merges = {}
        for text, rank in self.ranks.items():
            for i in range(1, len(text)):
                left, right = self.symbol(text[:i]), self.symbol(text[i:])
                if left is not None and right is not None:
                    merges[left << SYMBOL_BITS | right] = rank << RANK_AT | self.ids[text]
        self.pairs = PairTable(merges)
        self.seed = seed
        # Factor from the logarithm of a random number to the merges done before one is skipped; None skips none.
        self.scale = None if dropout <= 0 else 1 / log(1 - dropout) if dropout < 1 else 0.0

    def symbol(self, text: str) -> int | None:
        """The symbol of a piece or character; None for other texts."""
        return int(self.symbols[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def merge(self, unit: str, skips: Container[int] = ()) -> tuple[list[str], int]:
        """Pieces and further characters of one unit, and its number of merges, of which ``skips`` are left out.

        The agenda is a heap, so the time is almost linear in the length. A
        piece is known by its first character; ``end`` gives the character
        after it, and ``before`` the piece on its left.
        """
        rank_of, n, step = self.ranks.get, len(unit), -1
        end, before = list(range(1, n + 1)), list(range(-1, n))

        def offer(left: int, stop: int) -> None:
            rank = rank_of(unit[left:stop])
            if rank is not None:
                heappush(agenda, (rank, left, stop))

        agenda = [(rank, i, i + 2) for i, rank in enumerate(map(rank_of, map(add, unit, unit[1:]))) if rank is not None]
        heapify(agenda)
        while agenda:
            _, left, stop = heappop(agenda)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue
            step += 1
            if step in skips:
                continue
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                offer(left, end[stop])
            if before[left] >= 0:
                offer(before[left], stop)
        pieces, at = [], 0
        while at < n:
            pieces.append(unit[at : end[at]])
            at = end[at]
        return pieces, step + 1

    def merge_together(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, skip: np.ndarray, state: np.ndarray) -> None:
        """Do the merges of the units of ``text`` in place: a piece stands at its first character, -1 at the others.

        ``skip`` is the next merge that each unit leaves out, and ``state`` decides on those after.
        """
        n, rows = len(starts), int(sizes.max())
        inside = np.arange(rows)[:, None] < sizes
        places = np.where(inside, starts + np.arange(rows)[:, None], 0)
        # A row of edges above and below; an index counts through all rows.
        symbols = np.full((rows + 2, n), EDGE)
        symbols[1:-1][inside] = text[places[inside]]
        agenda = np.full((rows + 2, n), NO_MERGE)
        row = np.arange(rows + 2)[:, None] << ROW_AT
        agenda[1:-1] = self.pairs.find(symbols[1:-1].ravel(), symbols[2:].ravel()).reshape(rows, n) | row[1:-1]
        after = np.arange(n, (rows + 3) * n)
        before = np.arange(-n, (rows + 2) * n)
        flat, entries = symbols.ravel(), agenda.ravel()
        for step in count():
            best = agenda.min(axis=0)
            unit = np.flatnonzero(best < NO_MERGE)
            if not len(unit):
                break
            best = best[unit]
            at = ((best >> ROW_AT) & 0xFF) * n + unit
            left_out = skip[unit] == step
            if left_out.any():
                entries[at[left_out]] = NO_MERGE
                drawn = unit[left_out]
                state[drawn] = state[drawn] * np.uint64(STEP) + np.uint64(SHIFT)
                skip[drawn] = step + 1 + self.gaps(state[drawn])
                at, best = at[~left_out], best[~left_out]
            merged, right = best & 0xFFFFFFFF, after[at]
            following, previous = after[right], before[at]
            flat[at], flat[right], entries[right] = merged, -1, NO_MERGE
            after[at], before[following] = following, at
            entries[at] = self.pairs.find(merged, flat[following]) | (at // n << ROW_AT)
            entries[previous] = self.pairs.find(flat[previous], merged) | (previous // n << ROW_AT)
        text[places[inside]] = symbols[1:-1][inside]

    def gaps(self, state: np.ndarray) -> np.ndarray:
        """Merges done before the next skipped one, by random 64-bit states."""
        return (np.log(((state >> np.uint64(11)) + np.uint64(1)) / 2**53) * self.scale).astype(np.int64)

    def segment(self, unit: str, skips: Container[int] = ()) -> tuple[bytes, int]:
        """Piece ids of one unit as 32-bit integers, and its number of merges, of which ``skips`` are left out."""
        pieces, n = self.merge(unit, skips)
        found = [[self.ids[p]] if p in self.ids else self.byte_ids[list(p.encode())] for p in pieces]
        return np.concatenate(found).astype(np.int32).tobytes(), n

    def merge_long(self, text: np.ndarray, unit: str, start: int, skip: int, state: np.ndarray) -> None:
        """Do the merges of one unit of ``text`` in place, as ``merge_together`` does."""
        skips = set()
        # A unit has fewer than three merges a character.
        while skip < 3 * len(unit):
            skips.add(skip)
            state = state * np.uint64(STEP) + np.uint64(SHIFT)
            skip += 1 + int(self.gaps(state)[0])
        text[start : start + len(unit)] = -1
        for piece in self.merge(unit, skips)[0]:
            text[start] = self.symbol(piece)
            start += len(piece)

    def encode_together(self, texts: Sequence[str], keys: Sequence[int]) -> list[np.ndarray]:
        """Piece ids of texts, each of which gets a leading space first, as the library does. ``keys`` tell documents apart."""
        texts = [" " + t if t else "" for t in texts]
        joined = "".join(texts)
        if not joined:
            return [np.empty(0, np.int32)] * len(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([0, *map(len, texts)])
        # No piece crosses units: spaces start a word, a line feed has no merges, and a text starts afresh.
        space, feed = points == 32, points == 10
        begins = feed | space
        begins[1:] &= feed[1:] | ~space[:-1]
        begins[1:] |= feed[:-1]
        begins[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(points))
        skip, state = np.full(len(starts), NO_MERGE), np.zeros(len(starts), np.uint64)
        if self.scale is not None:
            first = np.searchsorted(starts, ends)
            place = np.arange(1, len(starts) + 1) - np.repeat(first[:-1], np.diff(first))
            base = np.array(keys, np.int64).view(np.uint64) + np.uint64(self.seed * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF)
            state = place.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.repeat(base, np.diff(first))
            state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            state ^= state >> np.uint64(31)
            skip = self.gaps(state)
        symbols = self.symbols[points]
        for i in np.flatnonzero(sizes > SHORT).tolist():
            self.merge_long(symbols, joined[starts[i] : starts[i] + sizes[i]], int(starts[i]), int(skip[i]), state[i : i + 1])
        short = np.flatnonzero((sizes > 1) & (sizes <= SHORT))
        # Units of like length share an array.
        short = short[np.argsort(sizes[short].astype(np.uint8), kind="stable")]
        for i in range(0, len(short), COLUMNS):
            some = short[i : i + COLUMNS]
            self.merge_together(symbols, starts[some], sizes[some], skip[some], state[some])
        return self.token_ids(symbols, ends)

    def token_ids(self, symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Piece ids of the merged texts that end at ``ends``; characters that are no piece become bytes."""
        width = (symbols >= 0).astype(np.int64)
        other = np.flatnonzero(symbols >= self.n_pieces)
        points = symbols[other] - self.n_pieces
        width[other] += (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        ids = np.repeat(symbols, width)
        ids[ids >= self.n_pieces] = self.byte_ids[np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        return np.split(ids, np.concatenate([[0], np.cumsum(width)])[ends[1:-1]])

    def encode(self, text: str | None, key: int = 0) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_together([text or ""], [key])[0]

    def decode(self, ids) -> str:
        """The text of piece ids, without the leading space that ``encode`` adds."""
        return b"".join(map(self.piece_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def groups(rows: Iterable[tuple[str, int]]) -> Iterator[list[tuple[str, int]]]:
    """Neighbouring rows whose texts have about GROUP_CHARS characters, which bounds the memory that encoding them takes."""
    group, chars = [], 0
    for row in rows:
        if group and chars + len(row[0]) > GROUP_CHARS:
            yield group
            group, chars = [], 0
        group.append(row)
        chars += len(row[0])
    if group:
        yield group


# The coder of this Python worker, kept from task to task, by run.
_worker: dict[str, PieceCoder] = {}


def worker_coder(run: str, shared: Broadcast) -> PieceCoder:
    if run not in _worker:
        _worker.clear()
        _worker[run] = PieceCoder(*shared.value)
    return _worker[run]


def _share(spark: SparkSession, model_file: str, *options) -> Broadcast:
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast((f.read(), *options))


def encode(
    docs: DataFrame,
    model_file: str,
    dropout: float = DROPOUT,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    copy_col: str | None = None,
) -> DataFrame:
    """Piece ids of every whole text.

    Returns doc_id, n_tokens, token_ids and lossless, which says that the ids
    decode to the text. Null and empty texts have no tokens. Characters
    outside the vocabulary become bytes. Rows with the same id and text get
    the same pieces, unless ``copy_col`` numbers them; dropout 0 gives those of the library.
    """
    shared, run = _share(docs.sparkSession, model_file, dropout, seed), uuid.uuid4().hex
    kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("lossless", pa.bool_())])

    @F.arrow_udf("struct<token_ids:array<int>,lossless:boolean>")
    def pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
        coder = worker_coder(run, shared)
        ids, exact = [], []
        for group in groups(zip((t.as_py() or "" for t in texts), keys.to_pylist())):
            coded = coder.encode_together(*zip(*group))
            ids += coded
            exact += [coder.decode(found.tolist()) == text for found, (text, _) in zip(coded, group)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values), pa.array(exact)], fields=list(kind))

    copy = [F.col(f"`{copy_col}`")] if copy_col else []
    key = F.xxhash64(F.col(f"`{id_col}`").isNull(), f"`{id_col}`", *copy)
    coded = docs.select(F.col(f"`{id_col}`").alias("doc_id"), pieces(f"`{text_col}`", key).alias("coded"))
    return coded.select("doc_id", F.size("coded.token_ids").cast("long").alias("n_tokens"), "coded.token_ids", "coded.lossless")


def decode(coded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The texts (doc_id, text) of arrays of piece ids. Null arrays give null."""
    shared, run = _share(coded.sparkSession, model_file, 0.0, 0), uuid.uuid4().hex

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        coder = worker_coder(run, shared)
        return pa.array([None if x is None else coder.decode(x) for x in ids.to_pylist()], pa.string())

    return coded.select(F.col(f"`{id_col}`").alias("doc_id"), texts(f"`{ids_col}`").alias("text"))


def model_file() -> str:
    """The BPE model with byte fallback in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents under the standard seed and dropout rate."""
    return encode(read_table(spark, data_dir, "documents"), model_file())
