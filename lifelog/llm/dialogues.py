"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is an optional system turn, then one or more pairs of a
user and an assistant turn, or nothing at all. Edits are Keep (free), Rerole to user or
assistant, Delete, and Insert of a turn with an empty text. A turn's first fault
counts: ``blank`` (no visible character), ``duplicate`` (role and text seen
earlier) or ``truncated`` (no final ``.``, ``!`` or ``?``). Blank and duplicate
turns must go; a truncated one costs extra if it stays.

The cheapest edits depend only on a conversation's signature, one letter per
turn for its role and fault. Signatures share their endings, so they form an automaton
that is read from the end: sorted by their reversed letters, each ending comes
up once in a task, and its cost and edits are worked out once for each state of the
grammar, whatever the number of conversations that end that way.

Turns are taken by number, nulls first, then by role and text. Null roles and texts
are read as one space, and null ids as one conversation. A conversation's turns
pass through a task in order, since their digest does; they are never held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lifelog.llm.common import materialise

FAULTS = ("blank", "duplicate", "truncated")
WHITE = " \t\n\v\f\r"
#: What may follow the last turn's role (by initials; first '' for none). The last one can be inserted.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
INSERT, REROLE, DELETE, UNFINISHED = 3, 3, 4, 3
#: Letter of a turn that must go; others have their role's initial (``o``: unknown), capital if truncated.
MUST_GO, OTHER = "x", "o"
ORDER = ("turn", "role", "text")

#: Cost of an ending, its first edit, and the ending after that edit.
Ending = tuple[float, str, "Ending | None"]


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their first fault and role initial."""
    space = F.lit(" ")
    turns = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    visible = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(visible == "", FAULTS[0]).when(repeat, FAULTS[1])
             .when(~F.right(visible, F.lit(1)).isin(*".!?"), FAULTS[2]))
    return turns.repartition("conv_id").select("*", fault.alias("fault"), F.left("role", F.lit(1)).alias("initial"))


def signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation: faults by kind, gaps in its numbers, illegal neighbours, signature."""
    order = Window.partitionBy("conv_id").orderBy(*ORDER)
    known = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise(OTHER)
    letter = F.when(F.col("fault").isin(*FAULTS[:2]), MUST_GO).when(F.col("fault") == FAULTS[2], F.upper(known)).otherwise(known)
    rows = with_faults(turns).select("conv_id", "turn", "fault", letter.alias("letter"), F.row_number().over(order).alias("n"),
                                     F.concat(F.lag("initial").over(order), "initial").alias("pair"),
                                     (~F.lag("turn").over(order).eqNullSafe(F.col("turn"))).alias("new"))
    distinct = F.count_if(F.col("new") & F.col("turn").isNotNull())
    letters = F.transform(F.sort_array(F.collect_list(F.struct("n", "letter"))), lambda t: t["letter"])
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - distinct, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"), F.array_join(letters, "").alias("signature"))


def cheaper(*options: Ending) -> Ending:
    """The cheapest option; of equal ones that whose first edit sorts first."""
    return min(options, key=lambda o: o[:2])


def with_inserts(kept: dict[str, Ending]) -> dict[str, Ending]:
    """The best ending after each role, if turns may also be inserted here."""
    insert = lambda ending: (INSERT + ending[0], "I", ending)
    best = {"u": cheaper(kept["u"], insert(kept["a"])), "a": cheaper(kept["a"], insert(kept["u"]))}
    return best | {state: cheaper(kept[state], insert(best["u"])) for state in ("", "s")}


def before(letter: str, after: dict[str, Ending]) -> dict[str, Ending]:
    """The best endings from a turn on, given those after it."""
    kept = {}
    for state, follows in FOLLOWS.items():
        options = [(DELETE + after[state][0], "D", after[state])]
        if letter != MUST_GO:
            extra, role = UNFINISHED * letter.isupper(), letter.lower()
            options.append((REROLE + extra + after[follows[-1]][0], "R", after[follows[-1]]))
            if role in follows:
                options.append((extra + after[role][0], "K", after[role]))
        kept[state] = cheaper(*options)
    return with_inserts(kept)


def edits(ending: Ending) -> str:
    letters = []
    while ending[2]:
        letters.append(ending[1])
        ending = ending[2]
    return "".join(letters)


def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost and edits of each signature; they come reversed and sorted."""
    done, unfinished = (0, "", None), (float("inf"), "", None)
    path, last = [with_inserts({"": done, "a": done, "s": unfinished, "u": unfinished})], ""
    for batch in batches:
        found = []
        for ending in batch["ending"]:
            shared = len(commonprefix((last, ending)))
            del path[shared + 1:]
            for letter in ending[shared:]:
                path.append(before(letter, path[-1]))
            last = ending
            found.append((ending[::-1], path[-1][""][0], edits(path[-1][""])))
        yield pd.DataFrame(found, columns=["signature", "cost", "audit"])


def cheapest_edits(found: DataFrame) -> DataFrame:
    """(signature, cost, audit) of every distinct signature; ``audit`` has one letter per edit."""
    endings = materialise(found.select(F.reverse("signature").alias("ending")).distinct())
    ranged = endings.repartitionByRange("ending").sortWithinPartitions("ending")
    return ranged.mapInPandas(solve, "signature string, cost long, audit string")


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str | None]]:
    """(summary, role, text) of every turn that stays or is new; without role at a conversation's end."""
    summary, audit, state = None, iter(""), ""

    def until_turn() -> Iterator[tuple[str, str]]:
        """Insert turns up to the next edit of a given turn, which is left in ``edit``."""
        nonlocal state, edit
        while (edit := next(audit, "")) == "I":
            state = FOLLOWS[state][-1]
            yield ROLES[state], ""

    edit = ""
    for batch in batches:
        for row in batch.to_pylist():
            if row["summary"]:
                if summary:
                    yield from ((summary, *turn) for turn in until_turn())
                    yield summary, None, None
                summary, state = row["summary"], ""
                audit = iter(summary["audit"])
                continue
            yield from ((summary, *turn) for turn in until_turn())
            if edit != "D":
                role = row["role"] if edit == "K" else ROLES[FOLLOWS[state][-1]]
                state = role[0]
                yield summary, role, row["text"]
    if summary:
        yield from ((summary, *turn) for turn in until_turn())
        yield summary, None, None


def with_summaries(turns: DataFrame, summaries: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after one row with its summary."""
    space = F.lit(" ")
    heads = summaries.select("conv_id", F.struct(*summaries.columns).alias("summary"))
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    both = heads.unionByName(rows, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("summary"), *ORDER).select("summary", "role", "text")


def repair_summaries(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost of the cheapest repair and its edits (``audit``)."""
    found = materialise(signatures(turns))
    return found.join(cheapest_edits(found), "signature").drop("signature")


def repaired_turns(turns: DataFrame, summaries: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations."""
    schema = StructType([summaries.schema["conv_id"], *StructType.fromDDL("position long, role string, text string")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, position = [], 0
        for summary, role, text in edited(batches):
            if role is not None:
                out.append((summary["conv_id"], position, role, text))
            position = 0 if role is None else position + 1
            if len(out) >= 1000:
                yield record_batch(out, schema)
                out = []
        yield record_batch(out, schema)

    return with_summaries(turns, summaries).mapInArrow(rows, schema)


def repair_digests(turns: DataFrame, summaries: DataFrame) -> DataFrame:
    """``summaries`` with the SHA-256 of each repaired conversation's ``role:text`` lines."""
    schema = StructType([*summaries.schema, StructField("repaired_sha256", StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, text_hash, gap = [], sha256(), ""
        for summary, role, text in edited(batches):
            if role is not None:
                text_hash.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
                continue
            out.append((*summary.values(), text_hash.hexdigest()))
            text_hash, gap = sha256(), ""
            if len(out) >= 1000:
                yield record_batch(out, schema)
                out = []
        yield record_batch(out, schema)

    return with_summaries(turns, summaries).mapInArrow(digests, schema)


def record_batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    columns = zip(*rows) if rows else ([] for _ in arrow)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)
