"""Finding licence notices in texts by MinHash over overlapping windows.

A text is a sequence of shingles, five words each.  Every window of ``WINDOW`` consecutive
shingles is reduced to its smallest hash, and so is every window of each notice.  A window
without changes has equal hashes on both sides, so a notice that is at least 80 % intact and
longer than a window shares one with its source; notices shorter than a window are looked up
by each of their shingles.  The share of a notice's shingles that stands near the place of a
hit then decides, and of notices that match the same words the better match counts.

The search is one DataFrame expression for each row; only the notices found are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.linededup import let

WIDTH, WINDOW = 5, 4
# Well-known notices by the SPDX name of their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": ["either version 2 of the License, or (at your option) any later version",
                "licensed under the GNU General Public License, version 2"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; words are runs of ASCII letters and digits in lower case."""
    def of(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - WIDTH + 1), lambda i: F.xxhash64(F.slice(words, i, WIDTH)))

    return let(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: F.when(F.size(w) >= WIDTH, of(w)).otherwise(F.array().cast("array<bigint>")))


def find_notices(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] = NOTICES,
                 percent: int = 80) -> DataFrame:
    """The licence notices in every text.

    Returns one row for each text and licence found: the id column, ``licence``, ``containment``
    (the share of the best matching notice's shingles that are there) and ``word`` (the first hit's
    place, counted in words from 0).  Null and short texts have none.  ``notices`` is a short list;
    its shingles become constants of the plan.
    """
    spark = df.sparkSession
    listed = spark.createDataFrame([(k, t) for k, texts in notices.items() for t in texts], "name string, text string")
    known = [(r["name"], r["s"]) for r in listed.select("name", shingles(F.col("text")).alias("s")).collect() if r["s"]]
    windows = {min(s[i:i + WINDOW]) for _, s in known if len(s) >= WINDOW for i in range(len(s) - WINDOW + 1)}
    single = {h for _, s in known if len(s) < WINDOW for h in s}
    longest = max(len(s) for _, s in known)
    templates = F.array(*[F.struct(F.lit(k).alias("name"), F.array(*map(F.lit, s)).alias("s")) for k, s in known])

    def hits(h: Column) -> Column:
        # Only a value that some notice's window has can make a window equal to it, so the others' need no minimum.
        def smallest(x: Column, i: Column) -> Column:
            return F.exists(F.sequence(F.greatest(i - WINDOW + 1, F.lit(0)), i), lambda j: F.array_min(F.slice(h, j + 1, WINDOW)) == x)

        hit = lambda x, i: x.isin(list(single)) | (x.isin(list(windows)) & smallest(x, i))
        return F.filter(F.transform(h, lambda x, i: F.when(hit(x, i), i)), lambda i: i.isNotNull())

    def matches(h: Column) -> Column:
        def near(i: Column) -> Column:
            start = F.greatest(i - longest, F.lit(0))
            around = F.slice(h, start + 1, F.lit(2 * longest + WINDOW))
            shares = let(around, lambda a: F.transform(templates, lambda t: let(F.array_intersect(t["s"], a), lambda both: F.struct(
                (F.size(both) / F.size(F.array_distinct(t["s"]))).alias("containment"),
                t["name"].alias("licence"), i.alias("word"), both.alias("both")))))
            # A notice gives way to a better one only if that one explains all of its shingles.
            beaten = lambda m, s: F.exists(s, lambda o: (o["containment"] > m["containment"]) & (F.size(F.array_except(m["both"], o["both"])) == 0))
            return let(F.filter(shares, lambda m: m["containment"] * 100 >= percent), lambda s: F.transform(
                F.filter(s, lambda m: ~beaten(m, s)), lambda m: F.struct(*[m[c].alias(c) for c in ("containment", "licence", "word")])))
        return F.flatten(F.transform(hits(h), near))

    found = df.select(F.col(id_col), F.inline(let(shingles(F.col(text_col)), matches)))
    return found.groupBy(id_col, "licence").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
