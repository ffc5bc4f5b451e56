"""People recorded twice, in a table made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from layerhouse.plans.identity import same_person

SCHEMA = ("id long, first_name string, last_name string, birth_date date, gender string, marital_status string, "
          "country string")


def test_faulty_second_records_are_found_and_relatives_are_not(spark):
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ren", "tor", "vel", "zan", "bri", "dun", "fes"]
    name = lambda: "".join(rng.choices(syllables, k=3)).capitalize()
    people = [(i, name(), name(), dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(15000)), rng.choice(["Male", "Female"]),
               rng.choice(["Single", "Married", "n/a"]), rng.choice(["France", "Germany", "n/a"])) for i in range(1, 801)]
    again = []
    for i, first, last, born, gender, status, country in people[:200]:
        fault = i % 4
        again.append((-i, last if fault == 2 else first, first if fault == 2 else last[0] + last[2:] if fault == 0 else last,
                      None if fault == 1 else born, *(("n/a",) * 3 if fault == 3 else (gender, status, country))))
    twins = [(1000 + i, name(), last, born, rng.choice(["Male", "Female"]), rng.choice(["Single", "Married"]), country)
             for i, _, last, born, _, _, country in people[300:310]]
    blank = [(5000 + i, None, " ", None, "n/a", None, "n/a") for i in range(300)]
    df = spark.createDataFrame(people + again + twins + blank, SCHEMA)
    got = {(r.id_a, r.id_b) for r in same_person(df).collect()}
    want = {(-i, i) for i in range(1, 201)}
    assert len(got & want) >= 0.97 * len(want)
    assert len(got - want) <= 0.03 * len(got)


def test_no_shared_key_gives_no_pair(spark):
    df = spark.createDataFrame([(1, "A", "B", None, None, None, None), (2, "C", None, None, None, None, None)], SCHEMA)
    assert same_person(df).count() == 0
    assert same_person(df.limit(0)).count() == 0
