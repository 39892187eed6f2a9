"""The trie of conversation prefixes against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random

from staffline.llm.turntrie import prefix_trie


def brute_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        under = [x for x in members if x[:len(node)] == node]
        childless = [x for x in under if not any(y[:-1] == x for y in under if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(x) == len(node) + 1 for x in under), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_every_prefix_has_a_node(spark):
    pick = random.Random(2)
    talks: dict[int, list] = {5: [], 12_345: []}
    # Made-up turns; many conversations begin alike, and some are longer than several blocks.
    for c in [*range(20, 60), -3, 40_000, 40_001]:
        old = talks[pick.choice(list(talks))]
        own = [(pick.choice(["user", "bot", ""]), pick.choice(["hi", "no", "é", ""])) for _ in range(pick.choice((0, 1, 3, 19)))]
        talks[c] = old[:pick.randrange(len(old) + 1)] + own
    rows = [(c, None if not i else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*talks, *talks]], "conv_id long")
    found = [tuple(r) for r in prefix_trie(df, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_trie(talks)
    assert {r[0] for r in found} <= set(talks)
    only_turns = prefix_trie(df).filter("depth = 0").collect()
    assert [r["n_convs"] for r in only_turns] == [sum(bool(t) for t in talks.values())]
    assert prefix_trie(df.limit(0)).count() == 0
