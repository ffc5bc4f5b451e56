"""Finding records that belong to the same person.

Records are compared only where they share a blocking key: a birth date and one
name, or both names in either order.  How telling an agreement is follows from
the data: chance agreement from how often values occur, agreement of true pairs
by expectation-maximisation over the counts of all comparison patterns.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.codes import UNKNOWN_LABEL
from layerhouse.operators.joins import materialize

# Comparison outcomes.  Names are one comparison, since a slip or a swap concerns both.
NAMES = ("same", "swapped", "one close", "one other", "different")
VALUES = ("same", "missing", "different")
FIELDS = ("birth_date", "gender", "marital_status", "country")

# Records of one blocking key are compared with so many that follow them, in order of all attributes.
WINDOW = 50

# Letters that may differ between close names, and random pairs drawn to see how often chance makes names close.
CLOSE, RANDOM_PAIRS = 2, 20_000

ROUNDS = 200


def _normal(name: str) -> Column:
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def _close(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, CLOSE) >= 0


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of records (structs, ``a.id < b.id``) that share a blocking key, each pair once.

    Blank names and missing birth dates make no key.
    """
    keys = F.array(
        F.when(F.col("birth_date").isNotNull(), F.concat_ws("\u0001", F.col("birth_date").cast("string"), "first")),
        F.when(F.col("birth_date").isNotNull(), F.concat_ws("\u0001", F.col("birth_date").cast("string"), "last")),
        F.concat_ws("\u0001", F.least("first", "last"), F.greatest("first", "last"), F.lit("names")))
    keys = F.array(F.when(F.col("first").isNotNull(), keys[0]), F.when(F.col("last").isNotNull(), keys[1]),
                   F.when(F.col("first").isNotNull() & F.col("last").isNotNull(), keys[2]))
    me = F.struct("id", "first", "last", *FIELDS)
    blocked = records.select(me.alias("a"), F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))
    following = (Window.partitionBy("key").orderBy("a.last", "a.first", *(f"a.{f}" for f in FIELDS), "a.id")
                 .rowsBetween(1, WINDOW))
    pairs = blocked.withColumn("others", F.collect_list("a").over(following)).where(F.size("others") > 0)
    pairs = pairs.select("a", F.explode("others").alias("b")).where(F.col("a.id") != F.col("b.id"))
    ordered = F.col("a.id") < F.col("b.id")
    return pairs.select(F.when(ordered, F.col("a")).otherwise(F.col("b")).alias("a"),
                        F.when(ordered, F.col("b")).otherwise(F.col("a")).alias("b")).dropDuplicates(["a", "b"])


def _patterns(pairs: DataFrame) -> DataFrame:
    """``id_a, id_b, names`` and one outcome per field, as positions in ``NAMES`` and ``VALUES``."""
    af, al, bf, bl = (F.col(f"{s}.{n}") for s in "ab" for n in ("first", "last"))
    yes = lambda c: F.coalesce(c, F.lit(False))
    one = yes(af == bf) | yes(al == bl) | yes(af == bl) | yes(al == bf)
    near = (yes(af == bf) & yes(_close(al, bl))) | (yes(al == bl) & yes(_close(af, bf)))
    names = (F.when(yes((af == bf) & (al == bl)), 0).when(yes((af == bl) & (al == bf)), 1)
             .when(near, 2).when(one, 3).otherwise(4))
    fields = [F.when(F.col(f"a.{f}").isNull() | F.col(f"b.{f}").isNull(), 1)
              .when(F.col(f"a.{f}") == F.col(f"b.{f}"), 0).otherwise(2).alias(f) for f in FIELDS]
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), names.alias("names"), *fields)


def _chance(records: DataFrame) -> list[np.ndarray]:
    """How often two unrelated records give each outcome, from how often values occur."""
    rows = max(records.count(), 1)

    def meets(a: str, b: str) -> float:
        """The chance that one record's ``a`` equals another's ``b``."""
        counts = [records.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias(n))
                  for c, n in ((a, "n"), (b, "m"))]
        both = counts[0].join(counts[1], "v") if a != b else counts[0].withColumn("m", F.col("n"))
        return float(both.agg(F.sum(F.col("n").cast("double") * F.col("m"))).first()[0] or 0) / rows ** 2 + 1e-12

    sample = records.select("last", F.xxhash64("id").alias("h")).where("last is not null").orderBy("h").limit(RANDOM_PAIRS)
    before = F.lag("last").over(Window.orderBy("h"))  # over the bounded sample only
    drawn = sample.select("last", before.alias("before")).where("before is not null and before <> last")
    n, close = drawn.agg(F.count(F.lit(1)), F.count_if(_close(F.col("last"), F.col("before")))).first()
    close = (close + 0.5) / (n + 1)
    first, last, crossed = meets("first", "first"), meets("last", "last"), meets("first", "last")
    names = [first * last, crossed ** 2, (first + last) * close, (first + last) * (1 - close) + 2 * crossed]
    found = [np.array([*names, max(1 - sum(names), 1e-12)])]
    for field in FIELDS:
        missing = records.where(F.col(field).isNull()).count() / rows
        same = meets(field, field)
        gone = 1 - (1 - missing) ** 2
        found.append(np.array([same, gone + 1e-12, max(1 - same - gone, 1e-12)]))
    return found


def weigh(patterns: np.ndarray, counts: np.ndarray, chance: list[np.ndarray]) -> np.ndarray:
    """The probability of each comparison pattern to come from one person.

    ``patterns`` has a row of outcomes per pattern, ``counts`` the pairs that
    show it.  Unrelated pairs follow ``chance``, given that they share a
    blocking key; the outcomes of true pairs and their share are fitted.
    """
    possible = np.array(list(itertools.product(*(range(len(c)) for c in chance))))
    blocked = (possible[:, 0] < 2) | (possible[:, 0] < 4) & (possible[:, 1] == 0)
    product = lambda table, rows: np.prod([t[rows[:, k]] for k, t in enumerate(table)], axis=0)
    unrelated = product(chance, patterns) / product(chance, possible[blocked]).sum()
    # Start from true pairs that mostly agree.
    same = [np.array([0.7, 0.1, 0.1, 0.05, 0.05]), *(np.array([0.8, 0.1, 0.1]) for _ in FIELDS)]
    share = 0.5
    for _ in range(ROUNDS):
        true = share * product(same, patterns)
        belongs = true / (true + (1 - share) * unrelated)
        weight = belongs * counts
        share = min(max(weight.sum() / counts.sum(), 1e-6), 1 - 1e-6)
        # One pair's worth of the starting belief keeps unseen outcomes possible.
        same = [(np.bincount(patterns[:, k], weight, len(t)) + 1 / len(t)) / (weight.sum() + 1) for k, t in enumerate(same)]
    return belongs


def same_person(records: DataFrame, least: float = 0.5) -> DataFrame:
    """``id_a, id_b, probability`` of pairs of records that probably are one person.

    ``records`` has ``id, first_name, last_name, birth_date, gender,
    marital_status, country``; ids are unique.  An unknown value (null or
    ``n/a``) speaks neither for nor against a pair.  Names are compared
    without case and outer spaces.
    """
    known = [F.nullif(F.col(f), F.lit(UNKNOWN_LABEL)).alias(f) for f in FIELDS[1:]]
    people = materialize(records.select("id", _normal("first_name").alias("first"), _normal("last_name").alias("last"),
                                        "birth_date", *known))
    compared = materialize(_patterns(candidate_pairs(people)))
    # At most 5 x 3^4 patterns.
    seen = compared.groupBy("names", *FIELDS).count().collect()
    if not seen:
        return compared.select("id_a", "id_b", F.lit(0.0).alias("probability"))
    table = np.array([list(r) for r in seen])
    chances = weigh(table[:, :-1], table[:, -1].astype(float), _chance(people))
    weights = people.sparkSession.createDataFrame(
        [(*map(int, r[:-1]), float(p)) for r, p in zip(table, chances) if p >= least],
        ", ".join(f"{c} int" for c in ("names", *FIELDS)) + ", probability double")
    return compared.join(F.broadcast(weights), ["names", *FIELDS]).select("id_a", "id_b", "probability")
