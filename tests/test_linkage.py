"""Matching records of people without known matches."""

from __future__ import annotations

import datetime as dt
import random

from staffline.operators.linkage import match_probabilities, same_people


def test_people_entered_twice_are_found(spark):
    """The people are made up; every tenth was entered again with one mistake."""
    pick = random.Random(1)
    name = lambda: "".join(pick.choice(["ka", "to", "mi", "ra", "ö"]) for _ in range(pick.randrange(2, 5)))
    people, twins = [], {}
    for i in range(2000):
        first, last, born, sex = name(), name(), dt.date(1960, 1, 1) + dt.timedelta(days=pick.randrange(9000)), pick.choice("FM")
        people.append((str(i), first, last, born, sex))
        if i % 10 == 0:
            people.append((f"{i}b", *pick.choice([
                (None, last, born, sex), (first, "  ", born, sex), (first, last[0] + last[2:], born, sex), (last, first, born, sex),
                (first, last, born + dt.timedelta(days=1), sex), (first, last, born, None), (first, last, born, sex)])))
            twins[str(i)] = f"{i}b"
    people += [("x", None, None, dt.date(1970, 1, 1), "F"), ("y", None, None, dt.date(1970, 1, 1), "F"), ("z", "ka", "to", None, "F"), ("za", "ka", "to", None, "F")]
    df = spark.createDataFrame(people, "record_id string, first_name string, last_name string, birth_date date, gender string").selectExpr("*", "1 AS names")
    found = same_people(df).collect()
    right = [r for r in found if twins.get(r["record_id"]) == r["other_record_id"]]
    assert len(right) >= 0.95 * len(twins) and len(right) >= 0.95 * len(found)
    assert all(0.5 <= r["probability"] <= 1 and r["record_id"] < r["other_record_id"] for r in found)
    assert len({(r["record_id"], r["other_record_id"]) for r in found}) == len(found)
    assert same_people(df.limit(0)).count() == 0


def test_many_copies_give_one_pair_each(spark):
    rows = [(f"{i:03}", "Ann", "Lee", dt.date(1980, 5, 5), "F") for i in range(300)]
    found = same_people(spark.createDataFrame(rows, "record_id string, first_name string, last_name string, birth_date date, gender string")).collect()
    assert sorted((r["record_id"], r["other_record_id"]) for r in found) == [("000", f"{i:03}") for i in range(1, 300)]


def test_common_coincidences_lose_against_matches():
    chances = match_probabilities({("one misspelt", "same", "same"): 500, ("first only", "same", "same"): 2000, ("first only", "same", "different"): 2000})
    assert chances["one misspelt", "same", "same"] > 0.9 > 0.1 > chances["first only", "same", "same"]
