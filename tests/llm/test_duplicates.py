"""Near-duplicates, repeated passages and vector search against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
from staffline.llm.components import components
from staffline.llm.linededup import drop_repeated_passages
from staffline.llm.neardup import near_duplicates, shingle_set
from staffline.llm.topk import nra, top_k
from staffline.llm.vectors import near_duplicate_vectors


def smallest_reached(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    base = [f"w{pick.randrange(500)}" for _ in range(80)]
    texts = {1: None, 2: "", 3: " \t\n", 4: "One", 5: "one", 6: "one two"}
    for i in range(7, 40):  # copies of one text with up to nine words changed, and others
        words = list(base) if i % 3 else [f"x{pick.randrange(500)}" for _ in range(60)]
        for _ in range(i % 10):
            words[pick.randrange(len(words))] = f"y{i}"
        texts[i] = " ".join(words)
    texts[40] = texts[9]
    sets = {i: set(shingle_set(t, 2).tolist()) for i, t in texts.items()}
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, component_id string, n int")
    rows = near_duplicates(df, width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == smallest_reached(list(texts), alike)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert near_duplicates(df.limit(0)).count() == 0


def test_repeated_passages_stay_in_the_first_document(spark):
    passage = "\n".join(f"shared line {i} " + " of some words" * 20 for i in range(12))
    rows = [(1, f"own start\n{passage}\nown end"), (2, f"another\nstart\n{passage}"), (3, None), (4, ""), (5, "own start\nnew"), (6, "\n\n\n")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hash int")
    found = {r["doc_id"]: r for r in drop_repeated_passages(df).collect()}
    assert [found[i]["text"] for i in (1, 3, 4, 5, 6)] == [dict(rows)[i] for i in (1, 3, 4, 5, 6)]
    assert found[2]["removed_chunks"] == 1 and found[2]["text"] == "another\nstart"
    assert drop_repeated_passages(df.limit(0)).count() == 0


def without_repeats(texts, least_letters):
    """The texts without lines in pairs that stand in an earlier text, or earlier in the same one, by a plain loop."""
    first, again = {}, set()
    for i, t in enumerate(texts):
        for at, pair in enumerate(zip(t, t[1:])):
            if first.setdefault(pair, (i, at)) != (i, at):
                again.add(pair)
    left = []
    for i, t in enumerate(texts):
        pairs = list(enumerate(zip(t, t[1:])))
        gone = {k for at, p in pairs if first[p] < (i, at - 1) for k in (at, at + 1)}
        gone -= {k for at, p in pairs if first[p] == (i, at) and p in again for k in (at, at + 1)}
        stretches = []
        for k in sorted(gone):
            if not stretches or stretches[-1][-1] != k - 1:
                stretches.append([])
            stretches[-1].append(k)
        out = {k for run in stretches if sum(c.isalnum() for k in run for c in t[k]) >= least_letters for k in run}
        left.append("\n".join(line for k, line in enumerate(t) if k not in out))
    return left


def test_repeated_runs_of_short_lines_go_completely(spark):
    pick = random.Random(3)
    texts = [[f"own {i} {k}" for k in range(3)] for i in range(60)]
    for t in texts:
        for _ in range(2):
            start, at = pick.randrange(30), pick.randrange(len(t) + 1)
            t[at:at] = [f"common {k}" for k in range(start, start + pick.randrange(1, 6))]
    texts += [["same"] * 5]
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for letters in (0, 25):
        found = {r["doc_id"]: r["text"] for r in drop_repeated_passages(df, least_letters=letters).collect()}
        assert [found[i] for i in range(len(texts))] == without_repeats(texts, letters)
    twice = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nd"), (2, "x\ny\nz")], "doc_id long, text string")
    assert sorted(r["text"] for r in drop_repeated_passages(twice, least_letters=0).collect()) == ["a\nb\nc", "d", "x\ny\nz"]


def test_shared_braces_stay_and_no_passage_is_lost_everywhere(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(45)) for name in "abc")
    code = ["def one(x) {\n  if (x) {\n    go(x);\n  }\n}\n", "def two(y) {\n  for (y) {\n    stop(y);\n  }\n}\n"]
    texts = [f"{a}\n{b}", f"{a}\n{b}\n{c}", f"{b}\n{c}", *code]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, removed_chunks string")
    found = {r["doc_id"]: (r["text"], r["removed_chunks"]) for r in drop_repeated_passages(df).collect()}
    assert [found[i] for i in range(5)] == [(texts[0], 0), (f"{b}\n{c}", 1), ("", 1), (code[0], 0), (code[1], 0)]


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(5)
    centre = random_.standard_normal(16)
    x = [(centre + 0.3 * random_.standard_normal(16)).tolist() for _ in range(30)]
    rows = [(i, v) for i, v in enumerate([*x, x[4], x[4]])]
    odd = [(90, None), (91, []), (92, [0.0] * 16), (93, [float("nan")] * 16), (94, [1.0, None] * 8), (95, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS n")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = {r["vec_id"]: r for r in near_duplicate_vectors(df).collect()}
    assert sum(found[i]["n_links"] for i in range(len(rows))) >= 0.97 * near.sum()
    assert all(found[i]["n_links"] <= near[i].sum() for i in range(len(rows)))
    assert found[31]["component_id"] == found[4]["component_id"]
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _ in odd)


def test_top_k_equals_brute_force_with_ties(spark):
    random_ = np.random.default_rng(6)
    x = random_.integers(-9, 9, (400, 6))
    x[50:150] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, []), (902, [1, None, 1, 1, 1, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k(df, df["vec_id"] % 50 == 0, 5).collect()
    for q in range(0, 400, 50):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == [(i, score[i]) for i in best]
    assert {r["query_id"] for r in found} == set(range(0, 400, 50))


def test_top_k_of_repeated_ids_and_of_an_empty_table(spark):
    df = spark.createDataFrame([(0, [3, 1], 7), (0, [1, 2], 8), (0, [1, 2], 8), (5, [1, 1], 1), (5, [1, 1], 1), (7, [-4, 9], 2)],
                               "vec_id long, vector array<long>, score int")
    found = [tuple(r) for r in top_k(df, df["vec_id"] == 0, 2).orderBy("rank").collect()]
    assert found == [(0, 1, 7, 14), (0, 2, 5, 3)]
    assert top_k(df.limit(0), df["vec_id"] == 0, 2).count() == 0


def test_bounds_never_lose_a_result():
    random_ = np.random.default_rng(1)
    for spread in (2, 50):
        x, queries = (random_.integers(-spread, spread, (n, 8)).astype(float) for n in (600, 20))
        banned = random_.random((20, 600)) < 0.01
        score = np.where(banned, -np.inf, queries @ x.T)
        open_ = nra(queries, x, 5, banned)
        assert all((score[q] >= np.sort(score[q])[-5])[~open_[q]].sum() == 0 for q in range(20))
