"""Periodic runs of words, found by catchers over completed power-of-two blocks of a growing text.

A square is a stretch of words followed by its copy.  For squares of each size class a catcher sits
on every block of 2**k words once it is complete; such blocks start every 2**(k-1) words.  Each
appended word completes one suffix of 2**k words, and that suffix is compared with the one block
that lies more than 2**(k-1) and at most 2**k words before it.  If they are equal, a square of that
period has been caught.  Neighbouring squares with one period are then merged into their run and
its ends are settled word by word.

A run of at least four periods always holds a block whose copy lies inside the run, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.neardup import mixed

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Texts are appended to one catcher until it holds so many characters.
CHARS_AT_ONCE = 2_000_000


class SquareCatcher:
    """Catches the squares of a sequence of integers, to which more can be appended at any time."""

    def __init__(self) -> None:
        self.words = np.zeros(0, np.int64)
        self.suffixes: list[np.ndarray] = []  # for each k, a hash of the 2**k words from every position
        self.caught: list[list[np.ndarray]] = []  # for each k, rows of (block, period)

    def append(self, words: np.ndarray) -> None:
        """Append words, and compare every suffix that they complete with its block."""
        self.words, k = np.concatenate([self.words, words]), 0
        while len(self.words) > 1 << k:
            if k == len(self.suffixes):
                self.suffixes.append(np.zeros(0, np.uint64))
                self.caught.append([])
            known, half = len(self.suffixes[k]), (1 << k) // 2
            if k:
                shorter = self.suffixes[k - 1]
                new = mixed(shorter[known:len(shorter) - half] * np.uint64(3) + shorter[known + half:])
            else:
                new = mixed(self.words[known:].view(np.uint64))
            self.suffixes[k] = suffix = np.concatenate([self.suffixes[k], new]) if known else new
            at, step = np.arange(max(known, half + 1), len(suffix)), max(half, 1)
            block = (at - half - 1) // step * step
            equal = np.flatnonzero(suffix[at] == suffix[block])
            self.caught[k].append(np.stack([block[equal], (at - block)[equal]], 1))
            k += 1

    def runs(self) -> np.ndarray:
        """Rows of (start, length, period) by start, then period, of all runs so far.

        A run has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` times its smallest period,
        and cannot be extended on either side.
        """
        found: dict[tuple[int, int], int] = {}
        for k, rows in enumerate(self.caught):
            block, period = np.concatenate(rows).T
            first = np.flatnonzero(np.diff(block, prepend=-1))  # a block's nearest copy gives the period
            block, period, step = block[first], period[first], max((1 << k) // 2, 1)
            if not len(block):
                continue
            new = np.flatnonzero((np.diff(block) != step) | (np.diff(period) != 0)) + 1
            begin, end = np.concatenate([[0], new]), np.concatenate([new, [len(block)]]) - 1
            # The blocks before and after were not caught, so a run ends less than a step beyond its squares.
            low = np.maximum(block[begin] - step, 0)
            high = np.minimum(block[end] + step + (1 << k) + period[begin], len(self.words))
            least = np.maximum(LEAST_WORDS, LEAST_PERIODS * period[begin])
            for i in np.flatnonzero(high - low >= least).tolist():
                a, b, p = int(low[i]), int(high[i]), int(period[begin[i]])
                same = np.concatenate([[False], self.words[a:b - p] == self.words[a + p:b], [False]])
                edges = np.flatnonzero(same[1:] != same[:-1])
                for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    if stop - start + p >= least[i]:
                        key = (a + start, stop - start + p)
                        found[key] = min(found.get(key, p), p)
        return np.array(sorted((*key, p) for key, p in found.items()), np.int64).reshape(-1, 3)


def _collapsed(texts: list[str]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without the repeats in runs."""
    # bytes.split() cuts at ASCII white space only.
    split = [t.encode().split() for t in texts]
    sizes = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(sizes)
    codes = np.zeros(ends[-1], np.int64)
    inside = np.ones(len(codes), bool)
    inside[ends - 1] = False
    codes[inside] = pd.factorize(np.array([w for words in split for w in words], object))[0]
    codes[~inside] = -1 - np.arange(len(texts))  # a word of its own ends each text, so no run crosses it
    catcher = SquareCatcher()
    catcher.append(codes)
    runs = catcher.runs()
    text_of = np.searchsorted(ends, runs[:, 0], side="right")
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]] - [ends[i] - sizes[i], 0, 0]
        if len(own):
            kept = np.ones(len(words), bool)
            for start, length, period in own.tolist():
                kept[start + period:start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        yield own, b" ".join(words)


def _in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        lot = np.cumsum([len(t) for t in texts]) // CHARS_AT_ONCE
        for a, b in zip(*(np.searchsorted(lot, np.unique(lot), side=s).tolist() for s in ("left", "right"))):
            runs, kept = zip(*_collapsed(texts[a:b]))
            yield pd.DataFrame({"id": batch["id"].iloc[a:b].to_numpy(), "text": [k.decode() for k in kept],
                                "runs": [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own in runs]})


def collapse_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    Returns one row per input row, also where ids are null or repeated: the id column, ``runs``
    (start as a word number from 0, length and smallest period, by start, then period) and ``text``,
    the words joined by one space without those that a run repeats.  Words are stretches of anything
    but ASCII white space.  A null or blank text has no run and gives an empty text.  Other columns
    are not returned.  Work and memory grow with n log n of a text's words, whatever it repeats.
    """
    kind = df.schema[id_col].dataType.simpleString()
    return (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(_in_batches, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
            .withColumnRenamed("id", id_col))


def run_digests(df: DataFrame) -> DataFrame:
    """For every document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return collapse_runs(df).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
