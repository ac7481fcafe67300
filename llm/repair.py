"""Repairing the turn structure of conversations by a parallel Viterbi search with rank convergence.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. The cheapest
edits that give one are the shortest path through four states, one for what was said last. Conversations are
cut into chunks, which are all solved at once, backwards, from guessed costs at their ends. A chunk is solved
again while the costs at the start of the next one differ from its guess by more than a constant, for only
differences decide on edits. Then edits are traced forwards, chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.common import numbered, saved

CHUNK = 4096
BLANKS = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: States: nothing said yet, or the role that spoke last. Then the role to speak next.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Costs of ending in each state: the turns still to insert.
END = (0, 2 * INSERT, INSERT, 0)
GUESS = (0, 0, 0, 0)

#: A turn's code tells its role (s, u, a or x for any other): in lower case if it is sound, in upper case if
#: truncated, as 1 to 4 if it must go. Edits: K keeps a turn, D deletes it, U and A give it the role user or
#: assistant, u and a insert such a turn before it (after it, at the end of a conversation).
ROLES, MUST_GO = "suax", "1234"
SPEAKS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


@cache
def choices(code: str, after: tuple[int, ...], state: int) -> tuple[int, str, int]:
    """The least cost from a turn on, the first edit of the ASCII-least cheapest audit, and the state it leads to.

    ``after`` has the costs from the next turn on, by state. An insertion stays at the turn.
    """
    def options(state: int, inserted: int) -> Iterator[tuple[int, str, int]]:
        then = NEXT[state]
        yield DELETE + after[state], "D", state
        if inserted < 2:  # a third insertion would only repeat the state after the first
            yield INSERT + min(options(then, inserted + 1))[0], "I", then
        if code not in MUST_GO:
            extra, role = TRUNCATED if code.isupper() else 0, SPEAKS.get(code.lower())
            if role == then or (role, state) == (SYSTEM, NONE):
                yield extra + after[role], "K", role
            yield extra + REROLE + after[then], "R", then
    return min(options(state, 0))


@cache
def before(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """The costs from a turn on, by state, as differences from the least, and the least."""
    costs = [choices(code, after, state)[0] for state in range(4)]
    return tuple(cost - min(costs) for cost in costs), min(costs)


@cache
def edits(code: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits made at a turn, and the state after it."""
    made = ""
    while True:
        _, edit, state = choices(code, after, state)
        letter = "ua"[state - USER] if edit in "IR" else edit
        made += letter.upper() if edit == "R" else letter
        if edit != "I":
            return made, state


def solve(codes: str, end: tuple[int, ...]) -> tuple[list[tuple[int, ...]], int]:
    """Costs after each turn of a chunk and before its first, last turn first, and the constant taken off them."""
    costs, total = [end], 0
    for code in reversed(codes):
        start, least = before(code, costs[-1])
        costs.append(start)
        total += least
    return costs, total


def solved(codes: pd.Series, end: pd.Series) -> pd.DataFrame:
    found = [solve(c, tuple(map(int, e))) for c, e in zip(codes, end)]
    return pd.DataFrame({"start": [list(costs[-1]) for costs, _ in found], "constant": [total for _, total in found]})


def exits(codes: pd.Series, end: pd.Series) -> pd.Series:
    """The state after a chunk for each state before it."""
    def run(codes: str, end: tuple[int, ...]) -> list[int]:
        costs, states = solve(codes, end)[0][-2::-1], list(range(4))
        for code, after in zip(codes, costs):
            states = [edits(code, after, state)[1] for state in states]
        return states
    return pd.Series([run(c, tuple(map(int, e))) for c, e in zip(codes, end)], dtype=object)


def traced(codes: pd.Series, end: pd.Series, entry: pd.Series, last: pd.Series) -> pd.Series:
    """The edits at each turn of a chunk that is entered in a given state."""
    def run(codes: str, end: tuple[int, ...], state: int, last: bool) -> list[str]:
        found = []
        for code, after in zip(codes, solve(codes, end)[0][-2::-1]):
            made, state = edits(code, after, state)
            found.append(made)
        while last and END[state]:
            state = NEXT[state]
            found[-1] += "ua"[state - USER]
        return found
    return pd.Series([run(c, tuple(map(int, e)), s, l) for c, e, s, l in zip(codes, end, entry, last)], dtype=object)


def converged(chunks: DataFrame) -> DataFrame:
    """``chunks`` (conv_id, chunk, codes, last) with the costs at their ends and starts, right but for a constant.

    One pass is mostly enough: after a few turns, the costs no longer depend on the guess by more than a constant.
    Turns of unknown role alone don't bring that about; a run of them takes one more pass for each chunk it fills.
    """
    def costs(values) -> Column:
        return F.array(*map(F.lit, values)).cast("array<int>")

    def again(rows: DataFrame) -> DataFrame:
        return saved(rows.withColumn("s", F.pandas_udf(solved, "start array<int>, constant long")("codes", "end")).select(*chunks.columns, "end", "s.*"), "chunks")

    found = again(chunks.withColumn("end", F.when(F.col("last"), costs(END)).otherwise(costs(GUESS))))
    while True:
        following = found.where("chunk > 0").select("conv_id", (F.col("chunk") - 1).alias("chunk"), F.col("start").alias("right"))
        checked = found.join(following, ["conv_id", "chunk"], "left")
        if checked.where("right != end").isEmpty():
            return found
        wrong = F.coalesce(F.col("right") != F.col("end"), F.lit(False))
        rerun = again(checked.where(wrong).withColumn("end", F.col("right")))
        found = saved(checked.where(~wrong).select(*found.columns).unionByName(rerun), "chunks")


def entered(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``entry``, the state in which the trace enters each; conversations of one chunk need no search."""
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, NONE
        for batch in batches:
            found = []
            for conversation, leads in zip(batch["conv_id"], batch["exits"]):
                state = state if conversation == last else NONE
                found.append(state)
                last, state = conversation, int(leads[state])
            yield batch[["conv_id", "chunk"]].assign(entry=found)

    several = chunks.join(chunks.where("chunk = 1").select("conv_id"), "conv_id", "left_semi")
    states = several.select("conv_id", "chunk", F.pandas_udf(exits, "array<int>")("codes", "end").alias("exits")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInPandas(follow, "conv_id long, chunk long, entry int")
    return chunks.join(states, ["conv_id", "chunk"], "left").withColumn("entry", F.coalesce("entry", F.lit(NONE)))


class Repaired(NamedTuple):
    """``turns`` and ``conversations`` as ``repair`` describes them."""
    turns: DataFrame
    conversations: DataFrame


def repair(turns: DataFrame, chunk: int = CHUNK) -> Repaired:
    """The cheapest edits that make sound conversations of ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn`` (null first; ties by role, then text); a null role or text counts as empty, and rows
    without conv_id are left out. A turn's first fault counts: blank, duplicate (role and text came earlier in the
    conversation) or truncated (no . ! or ? at its end). Blank and duplicate turns must be deleted. Of several
    cheapest repairs, that whose audit comes first in ASCII order is made.

    Turns of the result: conv_id, at and nth (their order), edit (Keep, Rerole, Delete or Insert, by initial), role,
    text and fault; deleted ones are among them. Conversations: conv_id, gaps (turn numbers missing), the number of
    blank, duplicate and truncated turns, illegal (neighbours that may not follow each other), cost and audit (the
    initials of all edits). Conversations without a row are absent.
    """
    rows = numbered(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")),
        "conv_id", F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    slim = rows.select(
        "conv_id", "at", F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit("y"), "role", "text").alias("y"),
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x").alias("role"),
        F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("fault"))
    firsts = slim.groupBy("conv_id", "x", "y").agg(F.min("at").alias("at")).select("conv_id", "at", F.lit(True).alias("first"))
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("first").isNull(), "duplicate") \
        .otherwise(F.col("fault"))
    slim = slim.join(firsts, ["conv_id", "at"], "left").withColumn("fault", fault)
    code = F.when(F.col("fault") == "truncated", F.upper("role")) \
        .when(F.col("fault").isNotNull(), F.translate("role", ROLES, MUST_GO)).otherwise(F.col("role"))
    faults = ["blank", "duplicate", "truncated"]
    coded = F.array_sort(F.collect_list(F.struct("at", code.alias("code"))))
    chunks = slim.groupBy("conv_id", F.floor(F.col("at") / chunk).alias("chunk")).agg(
        F.array_join(F.transform(coded, lambda row: row.code), "").alias("codes"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in faults])

    order = Window.partitionBy("conv_id").orderBy("chunk")
    spoken = F.translate(F.concat(F.coalesce(F.right(F.lag("codes").over(order), F.lit(1)), F.lit("")), "codes"),
                         ROLES.upper() + MUST_GO, ROLES * 2)
    legal = F.regexp_count(spoken, F.lit("[sa](?=u)|u(?=a)"))
    chunks = chunks.withColumns({"last": F.lead("chunk").over(order).isNull(), "illegal": F.length(spoken) - 1 - legal})
    chunks = entered(converged(saved(chunks, "codes")))
    chunks = saved(chunks.withColumn("edits", F.pandas_udf(traced, "array<string>")("codes", "end", "entry", "last")), "edits")

    audit = F.translate(F.array_join(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "edits"))), lambda c: c.edits)), ""), "uaUA", "IIRR")
    cost = F.sum("constant") + F.max(F.when(F.col("chunk") == 0, F.get("start", F.lit(NONE))))
    gaps = rows.select("conv_id", "turn").distinct().groupBy("conv_id") \
        .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    conversations = chunks.groupBy("conv_id").agg(
        *[F.sum(name).cast("long").alias(name) for name in [*faults, "illegal"]], cost.alias("cost"), audit.alias("audit"))

    made = rows.withColumn("chunk", F.floor(F.col("at") / chunk)).join(chunks.select("conv_id", "chunk", "codes", "edits"), ["conv_id", "chunk"])
    place = (F.col("at") % chunk).cast("int")
    code = F.substring("codes", place + 1, F.lit(1))
    fault = F.when(code.isin(*ROLES), None).when(code.isin(*ROLES.upper()), "truncated") \
        .when(F.rtrim("text", F.lit(BLANKS)) == "", "blank").otherwise("duplicate")
    made = made.select("conv_id", "at", "role", "text", fault.alias("fault"), F.posexplode(F.split(F.get("edits", place), "")).alias("nth", "e"))
    added = F.col("e").isin("u", "a")
    result = made.select(
        "conv_id", "at", "nth", F.translate("e", "uaUA", "IIRR").alias("edit"),
        F.when(F.lower("e") == "u", "user").when(F.lower("e") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(added, "").otherwise(F.col("text")).alias("text"), F.when(~added, F.col("fault")).alias("fault"))
    return Repaired(result, conversations.join(gaps, "conv_id"))
