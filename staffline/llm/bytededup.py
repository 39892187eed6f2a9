"""Removal of long byte strings that an earlier document holds as well.

Equal strings must meet without every position of the corpus being shuffled.  Each string of
``LENGTH`` bytes is therefore sent to the bucket of its anchor, the substring of ``ANCHOR`` bytes with
the smallest hash in it.  Neighbouring strings mostly share their anchor, so they travel as one piece
of text.  Within a bucket all strings are sorted by a 64-bit hash, one bucket at a time, and each
learns the smallest document that holds it.

Pieces and texts are shuffled in small parts, which compress well only with a dictionary: the
beginnings of some texts serve as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import cut
from staffline.llm.neardup import mixed

LENGTH, ANCHOR = 50, 12
LEVEL, FAST = 6, 3  # of compression; the pieces' text is several times the input, so it gets the fast one
# The dictionary holds so many characters of so many texts.
WORDS_OF, TEXTS = 200, 2000
# Bytes of text that a task takes at once, and that a bucket gets on average.
LOT, IN_BUCKET = 3_000_000, 2_000_000
CHUNK = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
AT = np.uint64(2 * CHUNK - 1)  # the bits for a position in a chunk
ROW = "bucket long, docs binary, at binary, size binary, text binary, known binary"


def _in_chunks(work, x: np.ndarray) -> list[np.ndarray]:
    """``work`` on the strings from every position, a chunk that fits into the processor's cache at a time."""
    parts = [work(x[a:a + CHUNK + LENGTH - 1], a) for a in range(0, len(x) - LENGTH + 1, CHUNK)]
    return [np.concatenate(column) for column in zip(*parts)]


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def _doubled(x: np.ndarray, most: int) -> dict[int, np.ndarray]:
    """A polynomial hash of the bytes from every position, for lengths 1, 2, 4 up to ``most``."""
    found, size = {1: x.astype(np.uint64) + np.uint64(1)}, 1
    while size < most:
        h = found[size]
        found[2 * size], size = h[:-size] * _power(size) + h[size:], 2 * size
    return found


def string_hashes(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``LENGTH`` bytes from every position that is ``wanted``."""
    def work(x: np.ndarray, offset: int) -> tuple[np.ndarray]:
        h, n = _doubled(x, 32), len(x) - LENGTH + 1
        found = h[32][:n] * _power(18) + h[16][32:n + 32] * _power(2) + h[2][48:n + 48]
        return mixed(found[wanted[offset:offset + n]]),

    return _in_chunks(work, x)[0]


def anchors(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the string from every position, where its anchor starts, and the anchor's hash."""
    def work(x: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        h = _doubled(x, 8)
        grams = mixed(h[8][:len(x) - ANCHOR + 1] * _power(4) + h[4][8:])
        low = grams & ~AT | np.arange(len(grams), dtype=np.uint64)  # of equal ones the first counts
        reach, size = LENGTH - ANCHOR + 1, 1
        while 2 * size <= reach:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        found = (np.minimum(low[:len(low) - reach + size], low[reach - size:]) & AT).astype(np.int64)
        return (found + offset).astype(np.int32), grams[found]

    return tuple(_in_chunks(work, x))


@lru_cache(2)
def _coder(dictionary: bytes, level: int = LEVEL) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def _packed(x: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(x).tobytes(), LEVEL)


def _unpacked(parts: Iterable[bytes], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, parts)), dtype)


def _lots(batches: Iterator[pd.DataFrame], most: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lots of (id, position, bytes).  Longer texts are cut so that each string lies in one part."""
    lot, size = [], 0
    for batch in batches:
        for i, text in zip(batch["id"].tolist(), batch["text"]):
            raw = text.encode()
            for at in range(0, len(raw) - LENGTH + 1, most):
                lot.append((i, at, raw[at:at + most + LENGTH - 1]))
                size += len(lot[-1][2])
                if size >= most:
                    yield lot
                    lot, size = [], 0
    if lot:
        yield lot


def _pieces(buckets: int, most: int, dictionary: bytes):
    """Deal the strings of each lot to buckets, every distinct piece of text once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(dictionary, FAST)[0]
        for lot in _lots(batches, most):
            x = np.frombuffer(b"".join(raw for _, _, raw in lot), np.uint8)
            sizes = np.array([len(raw) for _, _, raw in lot])
            first = np.cumsum(sizes) - sizes
            anchor, hashes = anchors(x)
            begins = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            begins[first] = True
            for end in np.cumsum(sizes)[:-1].tolist():
                begins[end - LENGTH + 1:end] = False  # strings that would cross into the next text
            new = np.flatnonzero(begins)
            part = np.searchsorted(first, new, side="right") - 1
            stop = np.minimum(np.append(new[1:], len(anchor)), (first + sizes)[part] - LENGTH + 1)
            size, docs = stop - new + LENGTH - 1, np.array([i for i, _, _ in lot])[part]
            at = new - first[part] + np.array([a for _, a, _ in lot])[part]
            texts = [bytes(x[a:b]) for a, b in zip(new.tolist(), (new + size).tolist())]
            same = pd.factorize(np.array(texts, object))[0]
            least = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, same, docs)
            later = docs > least[same]  # a smaller document of this lot holds the whole piece
            bucket = (mixed(hashes[new] + BASE) % np.uint64(buckets)).astype(np.int64)  # again, as anchors have small hashes
            order, rows = np.argsort(bucket, kind="stable"), []
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            for mine in np.split(order, cuts):
                sent, known = mine[~later[mine]], mine[later[mine]]
                rows.append((int(bucket[mine[0]]), _packed(np.diff(docs[sent], prepend=0)), _packed(at[sent]), _packed(size[sent].astype(np.uint8)),
                             coder.compress(b"".join([texts[i] for i in sent.tolist()])),
                             _packed(np.stack([docs[known], at[known], at[known] + size[known]], 1))))
            yield pd.DataFrame(rows, columns=["bucket", "docs", "at", "size", "text", "known"])

    return run


def _repeats(rows: pd.DataFrame, dictionary: bytes) -> pd.DataFrame:
    """The stretches of a bucket's pieces that smaller documents hold, start and stop in one number."""
    docs = np.concatenate([np.cumsum(_unpacked([steps], np.int64)) for steps in rows["docs"]])
    at, size = _unpacked(rows["at"], np.int64), _unpacked(rows["size"], np.uint8).astype(np.int64)
    x = np.frombuffer(b"".join(map(_coder(dictionary)[1].decompress, rows["text"])), np.uint8)
    found = _unpacked(rows["known"], np.int64).reshape(-1, 3)
    if len(docs):
        strings = size - LENGTH + 1
        piece = np.repeat(np.arange(len(docs), dtype=np.int32), strings)
        inside = np.arange(len(piece), dtype=np.int32) - np.repeat((np.cumsum(strings) - strings).astype(np.int32), strings)
        wanted = np.repeat(np.tile([True, False], len(docs)), np.stack([strings, size - strings], 1).ravel())
        key, doc = string_hashes(x, wanted), docs[piece]
        order = np.argsort(key)
        head = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        least = np.empty(len(key), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(doc[order], head), np.diff(np.append(head, len(key))))
        later = np.concatenate([[False], least < doc, [False]])
        # A stretch ends with its piece, also where the next piece begins with a repeat.
        edge = np.concatenate([[True], piece[1:] != piece[:-1], [True]])
        begin = np.flatnonzero(later[1:] & (~later[:-1] | edge))
        end = np.flatnonzero(later[:-1] & (~later[1:] | edge)) - 1
        start = at[piece[begin]] + inside[begin]
        found = np.concatenate([found, np.stack([doc[begin], start, start + end - begin + LENGTH], 1)])
    return pd.DataFrame({"id": found[:, 0], "stretch": found[:, 1] << 32 | found[:, 2]})


def _small(batches: Iterator[pd.DataFrame], dictionary: bytes) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(text=[_coder(dictionary)[0].compress((text or "").encode()) for text in batch["text"]])


def _without(batches: Iterator[pd.DataFrame], dictionary: bytes) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, spans, removed = [], [], []
        for text, stretches in zip(batch["text"], batch["stretches"]):
            raw = _coder(dictionary)[1].decompress(text)
            if stretches is None or not len(stretches):
                kept.append(raw), spans.append(0), removed.append(0)
                continue
            change = np.zeros(len(raw) + 1, np.int64)
            np.add.at(change, stretches >> 32, 1)
            np.subtract.at(change, stretches & 0xFFFFFFFF, 1)
            gone = np.cumsum(change) > 0
            kept.append(np.frombuffer(raw, np.uint8)[~gone[:-1]].tobytes())
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            removed.append(int(np.count_nonzero(gone)))
        yield pd.DataFrame({"id": batch["id"], "kept": kept, "n_removed": removed, "n_spans": spans})


def drop_repeated_bytes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lot: int = LOT) -> DataFrame:
    """Remove every byte of a text that lies in a string of ``LENGTH`` bytes which a document with a smaller id holds.

    Returns one row per input row: the id column, ``kept`` (the remaining UTF-8 bytes), ``n_removed``
    and ``n_spans`` (bytes and stretches removed).  Strings are judged on the input, and none spans two
    documents.  A null text counts as empty.  Rows whose id is null or repeated stay whole and remove
    nothing elsewhere.  Other columns are not returned.  A task holds about ``lot`` bytes of text at once.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = rows.filter(f"id is not null and octet_length(text) >= {LENGTH}")
    repeated = cut(rows.groupBy("id").count().filter("count > 1 and id is not null").select("id"))
    if not repeated.isEmpty():
        texts = texts.join(repeated, "id", "left_anti")
    size = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(size // IN_BUCKET, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    starts = texts.select(F.substring("text", 1, WORDS_OF).alias("start")).limit(TEXTS).collect()
    dictionary = "".join(r["start"] for r in starts).encode()
    stretches = cut(texts.mapInPandas(_pieces(buckets, lot, dictionary), ROW).groupBy("bucket")
                    .applyInPandas(lambda rows: _repeats(rows, dictionary), "id long, stretch long"))
    by_text = stretches.groupBy("id").agg(F.collect_list("stretch").alias("stretches"))
    small = rows.mapInPandas(lambda batches: _small(batches, dictionary), "id long, text binary")
    return (small.join(by_text, "id", "left")
            .mapInPandas(lambda batches: _without(batches, dictionary), "id long, kept binary, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))


def kept_digests(df: DataFrame) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    return drop_repeated_bytes(df).select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                                          "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
