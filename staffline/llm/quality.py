"""Document quality by co-training two views.

One classifier sees the text, the other the row's metadata.  Both begin with the labelled
documents.  In each round either one labels the unlabelled documents that it is most sure of,
and these join the training rows of the other.  Their scores are then calibrated on labelled
documents that neither was trained on, and a document's quality is the calibrated sum of both
views' log-odds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.learning import Logistic, fit, sigmoid

SYMBOLS = b"|#$%&*<>{}[]=_~^@\\/+"
MARKS = b".,;:!?"
HASHED = 32
ROUNDS = 5
# The share of the unlabelled sample that a view hands over in a round, and how sure it must be.
HANDED, SURE = 0.02, 0.95
TEXT_FEATURES = 13


def _share_table() -> np.ndarray:
    """For each byte, which of the counted groups it belongs to."""
    groups = [SYMBOLS, MARKS, b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n", b" \t"]
    table = np.zeros((256, len(groups)), np.float32)
    for i, g in enumerate(groups):
        table[list(g), i] = 1
    return table


BYTES = _share_table()


def text_features(text: str) -> list[float]:
    """Shares of kinds of characters, of repeated words and lines, and lengths."""
    raw = text.encode()
    words, lines = raw.split(), raw.split(b"\n")
    n, w = max(len(raw), 1), max(len(words), 1)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ BYTES / n
    counts = Counter(words)
    top = max(counts.values(), default=0) / w
    pairs = sum(a == b for a, b in zip(words, words[1:])) / w
    return [*np.sqrt(shares).tolist(), np.log1p(w), n / w if w else 0.0, np.log(len(counts) + 1) / np.log(w + 1.5), top, pairs,
            len(set(lines)) / len(lines), np.log1p(n / len(lines))]


def metadata_features(values: list) -> np.ndarray:
    """Numbers as logarithms, everything else hashed to one of ``HASHED`` places, with a place of its own for nulls."""
    out = np.zeros(HASHED + 2)
    for i, v in enumerate(values):
        if v is None or v != v:
            out[-1] += 1
        elif isinstance(v, (int, float)):
            out[-2] += np.log1p(abs(min(max(float(v), -1e300), 1e300)))
        else:
            out[xxhash.xxh3_64_intdigest(str(v), seed=i) % HASHED] += 1
    return out


@dataclass(frozen=True)
class QualityModel:
    text: Logistic
    metadata: Logistic
    calibration: Logistic

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return self.calibration.score(np.stack([self.text.logit(text), self.metadata.logit(metadata)], 1))


def co_train(text: np.ndarray, metadata: np.ndarray, y: np.ndarray, fold: np.ndarray) -> QualityModel:
    """Fit both views; ``y`` is -1 where unlabelled.  Labelled rows with ``fold`` 0 only calibrate."""
    views, known = (text, metadata), y >= 0
    marks = [np.where(known & (fold != 0), y, -1) for _ in views]  # what each view is trained on
    calibrates = known & (fold == 0)
    models = [fit(v[m >= 0], m[m >= 0]) for v, m in zip(views, marks)]
    for _ in range(ROUNDS):
        offers = []
        for view, model in zip(views, models):
            odds = model.logit(view)
            if calibrates.any():  # how sure a view is counts as measured on rows that it has not seen
                odds = fit(odds[calibrates, None], y[calibrates]).logit(odds[:, None])
            offers.append(sigmoid(odds))
        for k, p in enumerate(offers):
            other = 1 - k
            free = np.flatnonzero(~known & (marks[other] < 0))
            sure = free[np.maximum(p[free], 1 - p[free]) >= SURE]
            sure = sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")][:int(HANDED * len(y))]
            marks[other][sure] = p[sure] >= 0.5
        models = [fit(v[m >= 0], m[m >= 0]) for v, m in zip(views, marks)]
    odds = np.stack([m.logit(v) for m, v in zip(models, views)], 1)
    rows = calibrates if calibrates.any() else known
    return QualityModel(*models, fit(odds[rows], y[rows]))


def _features(batch: pd.DataFrame, metadata: list[str]) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_features(t) for t in batch["text"].fillna("")]).reshape(-1, TEXT_FEATURES)
    values = [batch[c].astype(object).tolist() for c in metadata]
    return text, np.array([metadata_features(list(v)) for v in zip(*values)]).reshape(-1, HASHED + 2)


def learn(df: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("lang", "source", "n_chars"), id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality", sample_rows: int = 12_000) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents and as many unlabelled ones, those with the smallest hash of their id.

    The two are drawn apart, so labels count in full however many documents have none.
    """
    marks = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
             .filter("id is not null and y in (0, 1)").groupBy("id").agg(F.min("y").alias("y")))
    ids = df.select(F.col(id_col).alias("id")).filter("id is not null")
    drawn = lambda rows: rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).distinct()
    chosen = drawn(ids.join(marks, "id")).unionByName(drawn(ids.join(marks, "id", "left_anti")), allowMissingColumns=True)
    columns = [F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)]
    names = [f"m{i}" for i in range(len(metadata))]
    sample = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *columns).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, other = _features(batch, names)
            yield pd.DataFrame({"t": list(text), "m": list(other), "y": batch["y"].fillna(-1).astype(int),
                                "fold": [xxhash.xxh3_64_intdigest(str(i)) % 4 for i in batch["id"]]})

    rows = sample.mapInPandas(run, "t array<double>, m array<double>, y int, fold int").limit(4 * sample_rows).toPandas()
    stack = lambda c, n: np.stack(rows[c].to_numpy()) if len(rows) else np.zeros((0, n))
    return co_train(stack("t", TEXT_FEATURES), stack("m", HASHED + 2), rows["y"].to_numpy(float), rows["fold"].to_numpy())


def quality_scores(df: DataFrame, model: QualityModel, metadata: tuple[str, ...] = ("lang", "source", "n_chars"),
                   text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """All rows and columns of ``df`` with a score from 0 to 1; null texts count as empty."""
    names = [f"m{i}" for i in range(len(metadata))]

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(*_features(rows, names)) if len(rows) else np.zeros(0))

    row = F.struct(F.col(text_col).alias("text"), *[F.col(c).alias(n) for c, n in zip(metadata, names)])
    return df.withColumn(score_col, score(row))


def document_quality(df: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 for good) of every document."""
    return quality_scores(df, learn(df, labels), score_col="score").select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
