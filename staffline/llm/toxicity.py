"""Toxicity scores from a lexicon of abusive terms, misspellings included.

Terms are learned from labelled texts: words, and stems that begin many words, which occur in
toxic texts far more often than in others.  They form a trie.  A Levenshtein automaton, run
over the trie from all terms at once, becomes one table of transitions: its states are the
sets of (trie node, edits so far) that a word's letters may have led to.  All words of a batch
then walk through the table in step, and most leave it after a few letters.

A hit inside quotation marks or after a reporting word counts apart from an open one, so
that the fitted model can tell quotation from abuse.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.learning import Logistic, fit

WORD = r"\w+"
# Terms of so many letters may have one edit; shorter ones must be exact.
LETTERS_FOR_EDIT = 5
STEM_LETTERS = (5, 6)
# Characters on each side of a hit that are searched for signs of quotation.
CONTEXT = 60
QUOTES = "\"“”„«»‹›‘’"
REPORTING = re.compile(r"(?i)\b(said|says|wrote|writes|called|quot\w+|term|word|slur|sagte|schrieb|nannte|dit|écrit|dijo|escribió)\b")
DEAD, PLAIN, EDITED = 0, 1, 2


@dataclass(frozen=True)
class Lexicon:
    """The automaton of a list of terms: ``step[state, letter]`` and the kind of hit ``ends[state]``."""

    letters: str
    step: np.ndarray
    ends: np.ndarray
    open_ends: np.ndarray

    def match(self, words: list[str]) -> np.ndarray:
        """For each word 0 (no hit), PLAIN or EDITED."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        table = np.zeros(max([*map(ord, self.letters), 0]) + 2, np.int64)
        for i, c in enumerate(self.letters, 1):
            table[ord(c)] = i
        code = table[np.minimum(code, len(table) - 1)]
        begins, found = np.cumsum(size) - size, np.zeros(len(words), np.int8)
        live, state, at = np.flatnonzero(size > 0), np.ones(int((size > 0).sum()), np.int64), 0
        while len(live):
            state = self.step[state, code[begins[live] + at]]
            at += 1
            found[live] = np.maximum(found[live], self.open_ends[state])
            ended = size[live] == at
            found[live[ended]] = np.maximum(found[live[ended]], self.ends[state[ended]])
            on = ~ended & (state != DEAD)
            live, state = live[on], state[on]
        return np.where(found == 0, 0, 3 - found).astype(np.int8)


def build_lexicon(terms: list[str], stems: list[str]) -> Lexicon:
    """Join the Levenshtein automata of whole ``terms`` and of ``stems``, which any letters may follow."""
    trie: list[dict[str, int]] = [{}]
    # For each node, the edits allowed to a term and to a stem that end there (-1: none does) and to any below it.
    kinds: list[tuple[int, int, int]] = [(-1, -1, max((int(len(t) >= LETTERS_FOR_EDIT) for t in terms), default=0))]
    for words, is_stem in ((terms, False), (stems, True)):
        for word in words:
            node, edits = 0, int(len(word) >= LETTERS_FOR_EDIT and not is_stem)
            for c in word:
                if c not in trie[node]:
                    trie[node][c] = len(trie)
                    trie.append({})
                    kinds.append((-1, -1, 0))
                node = trie[node][c]
                kinds[node] = (kinds[node][0], kinds[node][1], max(kinds[node][2], edits))
            kinds[node] = (kinds[node][0] if is_stem else edits, 0 if is_stem else kinds[node][1], kinds[node][2])
    letters = "".join(sorted({c for node in trie for c in node}))

    def closed(pairs: set[tuple[int, int]]) -> frozenset:
        """With the letters that the word may have left out, and without pairs that a better one covers."""
        every = pairs | {(n, 1) for node, e in pairs if not e for n in trie[node].values() if kinds[n][2]}
        return frozenset((n, e) for n, e in every if not e or (n, 0) not in every)

    start = closed({(0, 0)})
    names, todo, rows = {frozenset(): DEAD, start: 1}, [start], {}
    while todo:
        state = todo.pop()
        row = []
        for c in ["", *letters]:  # "" is any other letter
            then = {(trie[n][c], e) for n, e in state if c in trie[n] and e <= kinds[trie[n][c]][2]}
            then |= {(n, 1) for node, e in state if not e for n in (node, *trie[node].values()) if kinds[n][2]}
            then = closed(then)
            if then not in names:
                names[then] = len(names)
                todo.append(then)
            row.append(names[then])
        rows[names[state]] = row
    step = np.zeros((len(names), len(letters) + 1), np.int64)
    for i, row in rows.items():
        step[i] = row
    # Larger is better here: 2 for an exact hit, 1 for one with an edit.
    best = lambda state, which: max((2 - e for n, e in state if e <= kinds[n][which]), default=0)
    return Lexicon(letters, step, np.array([best(s, 0) for s in names], np.int8), np.array([best(s, 1) for s in names], np.int8))


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around a hit mark it as a quotation."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    return any(q in before for q in QUOTES) and any(q in after for q in QUOTES) or REPORTING.search(before) is not None


def features(texts: list[str], lexicon: Lexicon) -> np.ndarray:
    """For each text: hits with and without an edit, open and quoted, as logarithms, and their density."""
    lowered = [t.lower() for t in texts]
    words = [re.findall(WORD, t) for t in lowered]
    distinct = sorted(set().union(*words)) if words else []
    hits = dict(zip(distinct, lexicon.match(distinct).tolist())) if distinct else {}
    hits = {w: k for w, k in hits.items() if k}
    out = np.zeros((len(texts), 5))
    for i, (text, own) in enumerate(zip(lowered, words)):
        if hits.keys().isdisjoint(own):
            continue
        counts = [0, 0, 0, 0]
        for m in re.finditer(WORD, text):
            if kind := hits.get(m[0]):
                counts[2 * is_quoted(text, *m.span()) + kind - 1] += 1
        out[i, :4] = np.log1p(counts)
        out[i, 4] = np.sqrt(sum(counts) / len(own))
    return out


def learned_terms(sample: DataFrame, least_texts: int = 4, most: int = 300) -> tuple[list[str], list[str]]:
    """Words and stems that mark toxic texts in ``sample`` (``text``, ``y``).

    Equal texts count once.  A term occurs in ``least_texts`` toxic texts or more and is at least 20
    times as frequent there as in others; the ``most`` frequent ones are taken.
    """
    texts = sample.groupBy("text").agg(F.max("y").alias("y"))
    words = texts.select("y", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1)))).alias("word"))
    totals = texts.agg(F.sum("y").alias("ones"), F.count("*").alias("all")).first()
    ones = max(int(totals["ones"] or 0), 1)
    share = max(int(totals["all"]) - ones, 1) / ones

    def marked(df: DataFrame, key: str, *more: Column) -> list:
        counts = df.groupBy(key).agg(F.sum("y").alias("a"), F.sum(1 - F.col("y")).alias("b"), *more)
        return (counts.filter((F.col("a") >= least_texts) & (F.col("a") * share >= 20 * (F.col("b") + 0.5)))
                .orderBy(F.desc("a"), key).limit(most).collect())

    terms = [r["word"] for r in marked(words, "word") if len(r["word"]) > 2]
    stems = [w for n in STEM_LETTERS for w in [
        r["stem"] for r in marked(words.filter(F.length("word") > n).withColumn("stem", F.substring("word", 1, n)), "stem",
                                  F.approx_count_distinct("word").alias("words")) if r["words"] >= 5]]
    return terms, [s for s in stems if not any(s != o and s.startswith(o) for o in stems)]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    model: Logistic


def learn(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most ``sample_rows`` of the labelled texts, those with the smallest hash of their id.

    Half of them give the terms, all of them the weights.  Without labels every text scores alike.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).filter("id is not null and y in (0, 1)")
    marks = marks.groupBy("id").agg(F.max("y").alias("y")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(marks), "id").select("id", "text", "y")  # sample_rows ids and labels
    lexicon = build_lexicon(*learned_terms(sample.filter(F.xxhash64("id", F.lit(1)) % 2 == 0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(features(batch["text"].tolist(), lexicon)), "y": batch["y"]})

    rows = sample.mapInPandas(run, "x array<double>, y int").limit(2 * sample_rows).toPandas()
    x = np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, 5))
    return ToxicityModel(lexicon, fit(x, rows["y"].to_numpy(float)))


def toxicity_scores(df: DataFrame, fitted: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """All rows and columns of ``df`` with a score from 0 to 1; null texts count as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = [features(texts.iloc[at:at + 500].fillna("").tolist(), fitted.lexicon) for at in range(0, len(texts), 500)]
        return pd.Series(fitted.model.score(np.concatenate(x)) if x else np.zeros(0))

    return df.withColumn(score_col, score(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are left for measuring."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, learning from the labels of four fifths of them only."""
    fitted = learn(df, labels.filter(~held_out()))
    return toxicity_scores(df, fitted, score_col="score").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
