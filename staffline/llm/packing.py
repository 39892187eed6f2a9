"""Packing tokenised examples into training sequences under several limits at once.

Every example asks for tokens, for one segment and for loss-bearing tokens, and a sequence
has a limit on each.  The dot-product heuristic fills one sequence at a time: of the waiting
examples that fit, it takes the one whose demand points most in the direction of the room
that is left.  When none fits, an example is cut and its first part fills the sequence, so
padding is left only where a limit on segments or loss binds, and in a task's last sequence.

Each task packs the rows of its own partition: nothing is shuffled, and sequence ids hold
the partition's number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.bpe import encoder

TOKENS, SEGMENTS, LOSS = range(3)


@dataclass
class Packer:
    """Places examples into sequences; ``limits`` are tokens, segments and loss-bearing tokens."""

    limits: tuple[int, int, int]
    waiting_at_most: int = 512
    waiting: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def add(self, example: int, size: int, prompt: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        """Take an example of ``size`` tokens, the first ``prompt`` of which bear no loss.

        Yields the pieces placed so far: example, start, length, sequence, offset.
        """
        start, whole = 0, min(self.limits[TOKENS], self.limits[LOSS])
        while size - start >= whole:  # a sequence of its own
            yield example, start, whole, self.sequences, 0
            self.sequences += 1
            start += whole
        if start < size:
            self.waiting.append((example, start, size, prompt))
        if len(self.waiting) >= self.waiting_at_most:
            yield from self.fill()

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Place all that still waits."""
        while self.waiting:
            yield from self.fill()

    def fill(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Fill one sequence."""
        limits = np.array(self.limits, float)
        room, offset = np.array(self.limits, np.int64), 0
        spans = np.array([(start, size, prompt) for _, start, size, prompt in self.waiting], np.int64)
        demand = np.stack([spans[:, 1] - spans[:, 0], np.ones(len(spans), np.int64),
                           spans[:, 1] - np.maximum(spans[:, 0], np.minimum(spans[:, 2], spans[:, 1]))], 1)
        here = np.ones(len(spans), bool)
        while here.any() and room[TOKENS] and room[SEGMENTS]:
            fits = here & (demand <= room).all(1)
            if fits.any():
                match = np.where(fits, (demand / limits) @ (room / limits), -1)
                i = int(match.argmax())
                example, start, size, _ = self.waiting[i]
                here[i] = False
                taken = size - start
            else:  # cut the longest one
                i = int(np.where(here, demand[:, TOKENS], -1).argmax())
                example, start, size, prompt = self.waiting[i]
                taken = int(min(room[TOKENS], size - start, max(0, prompt - start) + room[LOSS]))
                if not taken:
                    break
                self.waiting[i] = (example, start + taken, size, prompt)
            yield example, start, taken, self.sequences, offset
            room -= (taken, 1, min(taken, demand[i, LOSS]) if not here[i] else self._loss(start, taken, self.waiting[i][3]))
            offset += taken
            if here[i]:
                break
        self.sequences += 1
        self.waiting = [w for w, left in zip(self.waiting, here) if left]

    @staticmethod
    def _loss(start: int, taken: int, prompt: int) -> int:
        return max(0, start + taken - max(start, prompt))


def pack_texts(df: DataFrame, ranks_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
               prompt_col: str | None = None, tokens: int = 2048, segments: int = 256, loss: int | None = None) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences.

    ``prompt_col`` holds text that goes before each text and bears no loss.  Null texts count
    as empty.  Returns one row per piece: the id column, ``start`` and ``length`` within its
    example, ``doc_tokens`` (the example's size), ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (binary, little-endian unsigned 32-bit).  Every token lies in exactly one piece.
    """
    limits = (tokens, segments, tokens if loss is None else loss)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, packer = encoder(ranks_path), Packer(limits)
        base = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()
        held: dict[int, tuple[object, bytes]] = {}
        number = 0

        def rows(pieces) -> pd.DataFrame:
            out = []
            for example, start, length, sequence, offset in pieces:
                key, ids = held[example]
                out.append((key, start, length, len(ids) // 4, base + sequence, offset, ids[4 * start:4 * (start + length)]))
            return pd.DataFrame(out, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                prompts = list(bpe.encode_batch(part["prompt"].fillna("").tolist())) if prompt_col else [b""] * len(part)
                placed = []
                for key, prompt, ids in zip(part["id"], prompts, bpe.encode_batch(part["text"].fillna("").tolist())):
                    held[number] = key, prompt + ids + end
                    placed += packer.add(number, len(held[number][1]) // 4, len(prompt) // 4)
                    number += 1
                yield rows(placed)
                waiting = {w[0] for w in packer.waiting}
                held = {k: v for k, v in held.items() if k in waiting}
        yield rows(packer.finish())

    kind = df.schema[id_col].dataType.simpleString()
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
            .mapInPandas(run, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
            .withColumnRenamed("id", id_col))


def packed_digests(df: DataFrame, ranks_path: str, end_id: int = 1) -> DataFrame:
    """The pieces of ``pack_texts`` with a CRC-32 in place of their ids."""
    return pack_texts(df, ranks_path, end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
