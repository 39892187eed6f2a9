"""Finding records of one person that was entered twice, without known matches.

Records meet only if they share a blocking key (two of first name, last name and birth date, with
room for a date that is a day off or names that were exchanged).  Each pair is described by how its
names, dates and genders agree; there are only a few dozen such patterns.  Their counts are enough to
learn by expectation-maximisation how often each kind of agreement occurs among matches and among
others (Fellegi and Sunter's model), which gives every pattern its probability of being a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How often each level is expected among matches and among others that share a key.  The counts
# start from this, as if so many pairs had been seen.
PRIOR = {
    "names": {"same": (0.24, 0.01), "one missing": (0.24, 0.02), "exchanged": (0.24, 0.01), "one misspelt": (0.24, 0.02),
              "last only": (0.02, 0.44), "first only": (0.01, 0.44), "different": (0.01, 0.06)},
    "birth": {"same": (0.75, 0.9), "day off": (0.24, 0.05), "different": (0.01, 0.05)},
    "sex": {"same": (0.98, 0.5), "unknown": (0.01, 0.05), "different": (0.01, 0.45)},
}
PRIOR_PAIRS, ROUNDS = 20.0, 200
DETAILS = ["first_name", "last_name", "birth_date", "gender"]


def _with_keys(people: DataFrame) -> DataFrame:
    """One row for each blocking key of a record.  A missing part gives no key."""
    born = F.unix_date("birth_date")
    first, last = F.col("first"), F.col("last")
    keys = [F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), day.cast("long").alias("day")) for kind, a, b, day in (
        ("last", F.lit(""), last, born), ("first", first, F.lit(""), born),
        ("exchanged", F.least(first, last), F.when(first.isNotNull() & last.isNotNull(), F.greatest(first, last)), born),
        ("even", first, last, F.floor(born / 2)), ("odd", first, last, F.floor((born + 1) / 2)))]
    return (people.withColumn("key", F.explode(F.array(*keys)))
            .where("key.a is not null and key.b is not null and key.day is not null"))


def _patterns(pairs: DataFrame) -> DataFrame:
    """Describe how the two records of each pair agree."""
    same = lambda c: F.coalesce(F.col(f"l.{c}") == F.col(f"r.{c}"), F.lit(False))
    missing = lambda c: F.col(f"l.{c}").isNull() | F.col(f"r.{c}").isNull()
    near = lambda c: F.coalesce(F.levenshtein(f"l.{c}", f"r.{c}", 1) >= 0, F.lit(False))
    exchanged = F.coalesce((F.col("l.first") == F.col("r.last")) & (F.col("l.last") == F.col("r.first")), F.lit(False))
    names = (F.when(same("first") & same("last"), "same").when(exchanged, "exchanged")
             .when((same("first") & missing("last")) | (same("last") & missing("first")), "one missing")
             .when((same("first") & near("last")) | (same("last") & near("first")), "one misspelt")
             .when(same("last"), "last only").when(same("first"), "first only").otherwise("different"))
    off = F.abs(F.date_diff("l.birth_date", "r.birth_date"))
    birth = F.when(off == 0, "same").when(off == 1, "day off").otherwise("different")
    sex = F.when(missing("gender"), "unknown").when(same("gender"), "same").otherwise("different")
    return pairs.select(F.col("l.record_id").alias("record_id"), F.col("r.record_id").alias("other_record_id"),
                        names.alias("names"), birth.alias("birth"), sex.alias("sex"))


def match_probabilities(counts: dict[tuple[str, str, str], int]) -> dict[tuple[str, str, str], float]:
    """The probability that a pair is a match, for each (names, birth, sex) pattern of ``counts``."""
    rates, share = PRIOR, 0.5
    found: dict[tuple[str, str, str], float] = {}
    for _ in range(ROUNDS):
        for pattern in counts:
            match, other = share, 1 - share
            for level, field in zip(pattern, rates.values()):
                match, other = match * field[level][0], other * field[level][1]
            found[pattern] = match / (match + other)
        matches = sum(n * found[p] for p, n in counts.items())
        others = sum(counts.values()) - matches
        share = (matches + PRIOR_PAIRS / 2) / (matches + others + PRIOR_PAIRS)
        rates = {name: {level: (
            (PRIOR_PAIRS * m + sum(n * found[p] for p, n in counts.items() if p[i] == level)) / (PRIOR_PAIRS + matches),
            (PRIOR_PAIRS * u + sum(n * (1 - found[p]) for p, n in counts.items() if p[i] == level)) / (PRIOR_PAIRS + others))
            for level, (m, u) in levels.items()} for i, (name, levels) in enumerate(PRIOR.items())}
    return found


def same_people(register: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of records that are probably one person.

    ``register`` has ``record_id``, ``first_name``, ``last_name``, ``birth_date`` and ``gender``.
    Returns ``record_id``, ``other_record_id`` (the greater of the two) and ``probability``, at least
    ``least``.  Records that agree in all four details are compared with others once, through the
    smallest of them, and each is paired with that one, so copies don't multiply.  Records without a
    birth date or without any name are never paired.
    """
    name = lambda c: F.when(F.trim(c) != "", F.trim(c))
    known = register.where(F.col("birth_date").isNotNull() & F.coalesce(name("first_name"), name("last_name")).isNotNull())
    groups = known.groupBy(*DETAILS).agg(F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("copies"))
    people = groups.select("record_id", name("first_name").alias("first"), name("last_name").alias("last"), "birth_date", "gender")
    keyed = _with_keys(people)
    pairs = keyed.alias("l").join(keyed.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.record_id") < F.col("r.record_id")))
    # Two records may share several keys.
    patterns = _patterns(pairs).distinct().checkpoint()
    levels = list(PRIOR)
    counts = {tuple(r[c] for c in levels): r["count"] for r in patterns.groupBy(*levels).count().collect()}
    chances = match_probabilities(counts)
    learned = register.sparkSession.createDataFrame([(*p, c) for p, c in chances.items()], ", ".join(f"{c} string" for c in levels) + ", probability double")
    # The patterns are the combinations of a few levels: a bounded broadcast.
    found = patterns.join(F.broadcast(learned), levels).where(F.col("probability") >= least)
    agree = [F.col(f"g.{c}").eqNullSafe(F.col(f"k.{c}")) for c in DETAILS]
    copies = (groups.where("copies > 1").alias("g").join(known.alias("k"), reduce(lambda a, b: a & b, agree))
              .where("g.record_id < k.record_id").select("g.record_id", F.col("k.record_id").alias("other_record_id"), F.lit(1.0).alias("probability")))
    return found.select("record_id", "other_record_id", "probability").unionByName(copies)
