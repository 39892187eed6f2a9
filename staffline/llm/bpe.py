"""Byte-level BPE encoding and decoding without regular expressions.

Texts are joined into one array of code points.  A class table turns it into letters,
numbers, white space and the rest, and every character then acts on the scanner's state
as a transition function.  For this split rule each of these functions is either constant
or the identity, so composing them (the associative scan) is a running maximum over the
positions that set the state; a boundary is where the state changes.  The slices between
boundaries are looked up in a cache of encoded pieces, and the pieces it lacks are merged
together, all in step, by rank.

The split rule is the one of the public 50k byte-level vocabularies: contractions
('s 't 're 've 'm 'll 'd), then runs of letters, numbers or other symbols with an optional
space in front, then white space, whose last character goes with what follows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
# The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]
# First and last code points of the letters and the numbers that Unicode 16 added, for older character databases.
NEW_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
               (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
               (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
               (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
NONE = np.int32(2**31 - 1)
# Pieces of more bytes than this are merged one by one with a heap.
LONG_PIECE = 64
CACHED_PIECES = 400_000
CHARS_AT_ONCE = 1_000_000


@lru_cache(1)
def char_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    table[:] = [kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)]
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(text: str, text_starts: np.ndarray) -> np.ndarray:
    """Start positions of the pieces of several texts joined into ``text``.

    ``text_starts`` are the positions where the single texts begin; no piece spans two.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = char_classes()[code]
    first = np.zeros(n + 1, bool)
    first[text_starts[text_starts < n]] = True
    first[n] = True

    def at(shift: int, array: np.ndarray, fill: int) -> np.ndarray:
        return np.concatenate([array[shift:], np.full(shift, fill, array.dtype)])

    changes = np.empty(n, bool)
    changes[0] = True
    np.not_equal(kind[1:], kind[:-1], out=changes[1:])
    changes |= first[:n]
    white = kind == SPACE
    # White space before a visible character of the same text: it stands alone or, as a plain space, leads the next piece.
    last_white = white & ~at(1, white, True) & ~first[1:]
    joins = last_white & (code == 0x20)
    starts = changes | last_white
    after = np.flatnonzero(joins) + 1
    starts[after] = False

    # Contractions count only where the apostrophe begins a piece.
    quotes = np.flatnonzero((code == 0x27) & starts)
    if len(quotes):
        padded = np.concatenate([code, np.zeros(2, np.uint32)])
        edge = np.concatenate([first, np.ones(2, bool)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        own_one, own_two = ~edge[quotes + 1], ~edge[quotes + 1] & ~edge[quotes + 2]
        short = own_one & np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= own_two
        starts[quotes[short | long] + 1] = False
        ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        ends = ends[ends < n]
        # What follows a contraction begins a piece, unless a space before it already leads one.
        starts[ends] = True
    return np.flatnonzero(starts)


class BytePairEncoder:
    """Encodes texts by the ranks of ``path``, a tiktoken rank file or a tokenizers JSON file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.bytes_of = {i: b for b, i in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for whole, rank in self.ranks.items():
            for cut in range(1, len(whole)):
                a, b = self.ranks.get(whole[:cut]), self.ranks.get(whole[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = pairs
        self._hashed(pairs)
        self.cache: dict[str, bytes] = {}

    def _hashed(self, pairs: dict[int, int]) -> None:
        """An open-addressing table of the pairs for lookups of whole arrays."""
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        ids = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, int(len(keys)).bit_length() + 2)
        self.keys = np.full(1 << self.bits, np.iinfo(np.uint64).max, np.uint64)
        self.ids = np.full(1 << self.bits, NONE, np.int32)
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[slot] == np.iinfo(np.uint64).max
            _, one = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            taken = np.zeros(len(keys), bool)
            taken[one] = True
            taken &= free
            self.keys[slot[taken]], self.ids[slot[taken]] = keys[taken], ids[taken]
            keys, ids, slot = keys[~taken], ids[~taken], (slot[~taken] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The id (which is the rank) of each pair's joined bytes, NONE where there is none."""
        keys = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ids[slot], NONE)
        left = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != np.iinfo(np.uint64).max))
        for _ in range(self.probes - 1):
            if not len(left):
                break
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[left]]
            hit = found == keys[left]
            out[left[hit]] = self.ids[slot[left[hit]]]
            left = left[~hit & (found != np.iinfo(np.uint64).max)]
        return out

    def _merge_in_step(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes: each step merges every piece's best pair."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        # Column 0 stands before the first byte and the last column after the last one.
        cols = width + 2
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        token = np.full((n, cols), -1, np.int32)
        token[:, 1:-1] = self.of_byte[raw]
        token[np.arange(cols)[None, :] > size[:, None]] = -1
        rank = np.full((n, cols), NONE, np.int32)
        where = np.flatnonzero((token[:, 1:-1] >= 0) & (token[:, 2:] >= 0))
        r, c = where // width, where % width + 1
        rank[r, c] = self.merged(token[r, c], token[r, c + 1])
        after = np.tile(np.arange(1, cols + 1, dtype=np.int16), (n, 1))
        before = np.tile(np.arange(-1, cols - 1, dtype=np.int16), (n, 1))
        live = np.arange(n)
        while len(live):
            at = rank[live].argmin(1)
            best = rank[live, at]
            go = best != NONE
            live, at, best = live[go], at[go], best[go]
            if not len(live):
                break
            gone = after[live, at]
            then = after[live, gone]
            token[live, at] = best
            token[live, gone] = -1
            rank[live, gone] = NONE
            after[live, at] = then
            before[live, np.minimum(then, cols - 1)] = at
            rank[live, at] = self._beside(token, live, at, np.minimum(then, cols - 1))
            prior = np.maximum(before[live, at], 0)
            has = prior > 0
            rank[live[has], prior[has]] = self._beside(token, live[has], prior[has], at[has])
        kept = token >= 0
        ids, ends = token[kept].astype("<u4").tobytes(), (np.cumsum(kept.sum(1)) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _beside(self, token: np.ndarray, row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        left, right = token[row, a], token[row, b]
        return np.where(right >= 0, self.merged(left, np.maximum(right, 0)), NONE)

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one long piece, with a heap over its pairs and a linked list of its tokens."""
        token = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n, rank_of = len(token), self.pairs.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, token[i], token[i + 1]) for i in range(n - 1) if (r := rank_of(token[i] << 32 | token[i + 1])) is not None]
        heapify(heap)
        while heap:
            rank, i, a, b = heappop(heap)
            j = after[i] if token[i] >= 0 else n
            if j >= n or token[i] != a or token[j] != b:
                continue
            token[i], token[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of(rank << 32 | token[k])) is not None:
                    heappush(heap, (r, i, rank, token[k]))
            if (h := before[i]) >= 0 and (r := rank_of(token[h] << 32 | rank)) is not None:
                heappush(heap, (r, h, token[h], rank))
        return np.array([t for t in token if t >= 0], "<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        """Put the ids of ``pieces`` into the cache."""
        pieces = list(pieces)
        raw = [p.encode() for p in pieces]
        size, low = np.fromiter(map(len, raw), np.int64, len(raw)), 0
        for width in (8, 16, 32, LONG_PIECE):
            group = np.flatnonzero((size > low) & (size <= width)).tolist()
            if group:
                ids = self._merge_in_step([raw[i] for i in group], width)
                self.cache.update(zip([pieces[i] for i in group], ids))
            low = width
        self.cache.update((pieces[i], self._merge_long(raw[i])) for i in np.flatnonzero(size > low).tolist())

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        at = 0
        while at < len(texts):
            end, chars = at + 1, len(texts[at])
            while end < len(texts) and chars + len(texts[end]) <= CHARS_AT_ONCE:
                chars += len(texts[end])
                end += 1
            yield from self._encode(texts[at:end])
            at = end

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = "".join(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        starts = piece_starts(whole, bounds[:-1])
        cuts = np.searchsorted(starts, bounds).tolist()
        at = [*starts.tolist(), len(whole)]
        pieces = [whole[a:b] for a, b in zip(at, at[1:])]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        if missing := set(pieces).difference(self.cache):
            self._learn(missing)
        ids = self.cache.__getitem__
        for a, b in zip(cuts, cuts[1:]):
            yield b"".join(map(ids, pieces[a:b]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from a tiktoken rank file or a byte-level tokenizers JSON file."""
    if not path.endswith(".json"):
        with open(path, "rb") as f:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    # Such files write each byte as a printable character: itself if it is one, else one from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in model.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special}


@lru_cache(2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of ``path``, loaded once in each Python worker."""
    return BytePairEncoder(path)


def encode_texts(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: the id column, ``ids`` (binary, little-endian unsigned
    32-bit) and ``decoded`` (binary).  A null text counts as empty.  ``ranks_path`` must be
    readable on every executor, as an installed vocabulary file is.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(ranks_path)
        for batch in batches:
            ids = list(bpe.encode_batch(batch["text"].fillna("").tolist()))
            yield pd.DataFrame({"id": batch["id"], "ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    kind = df.schema[id_col].dataType.simpleString()
    return (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_col))


def encoding_digests(df: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes of every document."""
    return encode_texts(df, ranks_path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
