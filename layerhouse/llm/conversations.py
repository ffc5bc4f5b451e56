"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of order.

A well-formed conversation is empty, or an optional system turn and then pairs
of a user and an assistant turn.  Each conversation is written as a signature,
one letter a turn for its role and fault.  Signatures are sorted from their
ends, so that conversations ending alike share the nodes of one automaton.  A
node stands for one suffix: it holds, for each state of the grammar, the least
cost of repairing that suffix and the first edit that does so; the remaining
edits are those of the node behind it.

Edits and their costs: keep a turn (K, 0), give it the other role (R, 1),
delete it (D, 2), insert an empty user or assistant turn (I, 5).  Blank and
repeated turns must go; a cut-off turn that stays costs 5 more.  Of equally
cheap repairs, the one whose letters sort first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window

from layerhouse.llm.batches import store, text_slices

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Grammar states: at the start, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The turn that may be put at each state by an edit.
EXPECTED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}

# Costs and first edits behind the last turn.
END_COSTS, END_EDITS = (0, 2 * INSERT, INSERT, 0), (" ", "I", "I", " ")


@cache
def node(symbol: str, behind: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[str, ...]]:
    """The node of ``symbol`` before a suffix with the costs ``behind``: a base cost, costs above it, first edits.

    ``symbol`` is ``x`` for a turn that must go, else the initial of its
    role (``o`` for any other), in capitals if the turn is cut off.
    """
    best = []
    for state in STATES:
        options = [(DELETE + behind[state], "D")]
        if symbol != "x":
            extra = TRUNCATED if symbol.isupper() else 0
            if (state, symbol.lower()) in MOVES:
                options.append((extra + behind[MOVES[state, symbol.lower()]], "K"))
            options.append((extra + REROLE + behind[MOVES[state, EXPECTED[state]]], "R"))
        best.append(min(options))
    after_user, after_assistant = best[2], best[3]
    best[2] = min(after_user, (INSERT + after_assistant[0], "I"))
    best[3] = min(after_assistant, (INSERT + after_user[0], "I"))
    for state in (0, 1):
        best[state] = min(best[state], (INSERT + best[2][0], "I"))
    base = min(cost for cost, _ in best)
    return base, tuple(cost - base for cost, _ in best), tuple(edit for _, edit in best)


class SuffixAutomaton:
    """Nodes of the suffixes of one signature after another, which arrive sorted from their ends.

    A suffix shared with the signature before keeps its nodes.  No later
    signature ends in a suffix that was left behind, so only the nodes of the
    current one are held.
    """

    def __init__(self) -> None:
        self.backwards = ""
        self.nodes = [(0, END_COSTS, END_EDITS)]
        self.answer = (0, "")

    def repair(self, backwards: str) -> tuple[int, str]:
        """The least cost and the edits for a signature, given from its end to its start."""
        if backwards != self.backwards:
            same = len(commonprefix((backwards, self.backwards)))
            del self.nodes[same + 1:]
            for symbol in backwards[same:]:
                cost, behind, _ = self.nodes[-1]
                base, costs, edits = node(symbol, behind)
                self.nodes.append((cost + base, costs, edits))
            self.backwards = backwards
            self.answer = (self.nodes[-1][0] + self.nodes[-1][1][0], "".join(self._edits()))
        return self.answer

    def _edits(self) -> Iterator[str]:
        state, at = 0, len(self.backwards)
        while True:
            edit = self.nodes[at][2][state]
            if edit == " ":
                return
            yield edit
            if edit != "D":
                role = self.backwards[at - 1].lower() if edit == "K" else EXPECTED[state]
                state = MOVES[state, role]
            if edit != "I":
                at -= 1


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _tie(text: Column) -> Column:
    return F.md5(text)


def inspect(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it well-formed.

    ``gaps`` counts turn numbers missing between the smallest and the largest,
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault,
    ``illegal`` the neighbouring turns whose roles don't follow each other,
    ``cost`` and ``audit`` are the repair's cost and edits in order.

    Turns go by number, those without one first, equal numbers by role and a
    checksum of the text.  A null text is blank, a null role none of the
    three.  A null key is a conversation of its own.  An empty table gives no
    row.  Texts stay out of the shuffle; a conversation's turns are gathered
    as a few dozen bytes each.
    """
    value = F.coalesce(text, F.lit(""))
    end = F.rtrim(value, F.lit(SPACES))
    rows = df.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                     _tie(value).alias("tie"), (end == "").alias("blank"),
                     (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("open"))
    seen = Window.partitionBy("key", "role", "tie").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("key").withColumn("again", ~F.col("blank") & (F.row_number().over(seen) > 1))
    cut = ~F.col("blank") & ~F.col("again") & F.col("open")
    kind = F.when(_initial(F.col("role")).isin("s", "u", "a"), _initial(F.col("role"))).otherwise("o")
    symbol = F.when(F.col("blank") | F.col("again"), "x").when(cut, F.upper(kind)).otherwise(kind)
    found = rows.groupBy("key").agg(
        F.count_if("blank").alias("blank"), F.count_if("again").alias("duplicate"), F.count_if(cut).alias("truncated"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "tie", symbol.alias("symbol")))).alias("turns"))
    numbers = F.filter(F.col("turns.turn"), F.isnotnull)
    initials = F.transform("turns.role", _initial)
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns") - 1),
                       lambda a, b: F.concat(a, b))
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    signatures = store(found.select(
        "key", F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.reverse(F.array_join("turns.symbol", "")).alias("backwards")), "signatures")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        for batch in batches:
            made = [automaton.repair(s) for s in batch.column("backwards").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c for c, _ in made], pa.int64()), pa.array([a for _, a in made], pa.string())],
                names=[key, *batch.schema.names[1:-1], "cost", "audit"])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = signatures.repartitionByRange(parts, "backwards", "key").sortWithinPartitions("backwards", "key")
    counts = ", ".join(f"{n} long" for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return ordered.mapInArrow(solve, _schema(df, key, f"{counts}, audit string"))


def repair(df: DataFrame, report: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """``key, place, role, text, edit``: the turns of every conversation after the edits of ``report``.

    ``report`` comes from ``inspect`` on the same rows.  A conversation's
    turns stand together and in order, ``place`` from 0; one left without
    turns gives no row.  Texts are read once and streamed, however long the
    conversation.
    """
    value = F.coalesce(text, F.lit(""))
    turns = df.select(F.col(key).alias("key"), F.lit(1).alias("part"), F.col(turn).alias("turn"),
                      F.coalesce(role, F.lit("")).alias("role"), _tie(value).alias("tie"), value.alias("text"))
    plans = report.select(F.col(key).alias("key"), F.lit(0).alias("part"), F.lit(None).cast(df.schema[turn].dataType)
                          .alias("turn"), F.lit("").alias("role"), F.lit("").alias("tie"), F.col("audit").alias("text"))
    order = ["key", "part", F.col("turn").asc_nulls_first(), "role", "tie"]
    schema = _schema(df, key, "place long, role string, text string, edit string")
    as_batch = _batcher(schema)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, plan, at, state, place = None, "", 0, 0, 0
        made: list[tuple] = []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal state, place
            state = MOVES[state, role[:1]]
            made.append((current, place, role, text, edit))
            place += 1

        def insert() -> None:
            nonlocal at
            while plan[at:at + 1] == "I":
                put(ROLES[EXPECTED[state]], "", "I")
                at += 1

        for batch in batches:
            for rows in text_slices(batch, "text"):
                columns = (rows.column(n).to_pylist() for n in ("key", "part", "role", "text"))
                for row_key, is_turn, row_role, row_text in zip(*columns):
                    insert()
                    if not is_turn:
                        current, plan, at, state, place = row_key, row_text, 0, 0, 0
                        continue
                    edit = plan[at]
                    at += 1
                    if edit != "D":
                        put(row_role if edit == "K" else ROLES[EXPECTED[state]], row_text, edit)
                yield as_batch(made)
                made.clear()
        insert()
        yield as_batch(made)

    together = plans.unionByName(turns).repartition("key").sortWithinPartitions(*order)
    return together.mapInArrow(edited, schema)


def checksums(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, sha256`` of each conversation's ``role:text`` lines, for turns exactly as ``repair`` returns them."""
    schema = _schema(turns, key, "sha256 string")
    as_batch = _batcher(schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            columns = (batch.column(n).to_pylist() for n in (key, "place", "role", "text"))
            for row_key, place, role, text in zip(*columns):
                if place:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = row_key, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield as_batch(done)
        yield as_batch([(current, digest.hexdigest())] if digest else [])

    return turns.mapInArrow(digests, schema)


def _schema(df: DataFrame, key: str, others: str) -> StructType:
    return StructType([StructField(key, df.schema[key].dataType), *StructType.fromDDL(others)])


def _batcher(schema: StructType) -> Callable[[list[tuple]], pa.RecordBatch]:
    """A function turning rows into one Arrow batch of ``schema``."""
    arrow = to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((),) * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return batch
