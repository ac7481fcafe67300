"""Repair and prefix tree of conversations against plain models, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from llm.common import WORD, digests, numbered
from llm.prefixes import BLOCK, digested, prefix_tree
from llm.repair import repair
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, role string, text string"


def in_order(rows):
    """Turns of each conversation, null turns first, nulls as empty texts."""
    found = {}
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x in rows if c is not None),
                                         key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])):
        found.setdefault(conv, []).append((turn, role, text))
    return found


def repaired_by_search(turns):
    """Counts, cost, audit and text of one conversation, by trying every edit at every turn."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    def follows(before, initial):
        return initial in {"": "su", "s": "u", "u": "a", "a": "u"}[before]

    @cache
    def best(at, before, added):
        """(cost, audit, lines) of the cheapest rest."""
        found = [(0, "", ())] if at == len(turns) and before in ("", "a") else []
        if added < 3:
            for role in ("user", "assistant"):
                if follows(before, role[0]):
                    cost, audit, lines = best(at, role[0], added + 1)
                    found.append((cost + 2, "I" + audit, (f"{role}:", *lines)))
        if at < len(turns):
            _, role, text = turns[at]
            cost, audit, lines = best(at + 1, before, 0)
            found.append((cost + 3, "D" + audit, lines))
            if faults[at] in (None, "truncated"):
                for edit, name, price in [("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)]:
                    if name and follows(before, name[0]):
                        cost, audit, lines = best(at + 1, name[0], 0)
                        found.append((cost + price + (faults[at] == "truncated"), edit + audit, (f"{name}:{text}", *lines)))
        return min(found, default=(10 ** 6, "~", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def random_turns(seed, conversations=60, most=12):
    """Invented turns with every fault: odd roles, blank, repeated and cut-off texts, null and repeated numbers."""
    rnd, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rnd.randint(1, most)):
            rows.append((conv, rnd.choice([None, turn, turn, turn, turn + 1]),
                         rnd.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
                         rnd.choice(["Yes.", "No!", "Why?", "so", " \n", "", None, f"{turn}.", f"{turn}. ", f"{conv}"])))
    return rows


@pytest.mark.parametrize("chunk", [4096, 3, 1])
def test_repair_is_the_cheapest(spark, chunk):
    rows = random_turns(chunk) + [(None, 1, "user", "Left out."), (77, 1, "user", "One."), (77, 1, "user", "One.")]
    fixed = repair(spark.createDataFrame(rows, TURNS).withColumns({"at": F.lit("x"), "edit": F.lit(1)}), chunk)
    lines = digests(fixed.turns.where("edit != 'D'").withColumn("line", F.concat_ws(":", "role", "text")),
                    "conv_id", ["at", "nth"], "line", "\n")
    got = {r["conv_id"]: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                          r.sha256 or sha256(b"").hexdigest())
           for r in fixed.conversations.join(lines, "conv_id", "left").collect()}
    assert got == {conv: repaired_by_search(turns) for conv, turns in in_order(rows).items()}


def test_repair_keeps_a_sound_conversation_and_takes_no_rows(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So. " * 50_000)]
    fixed = repair(spark.createDataFrame(rows, TURNS))
    assert [(r.role, r.text, r.edit, r.fault) for r in fixed.turns.orderBy("at").collect()] == [(r[2], r[3], "K", None) for r in rows]
    nothing = repair(spark.createDataFrame([], TURNS))
    assert nothing.turns.count() == nothing.conversations.count() == 0


def tree_by_search(conversations):
    """The nodes of all beginnings, from each conversation's list of turns."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in members)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        nodes.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(len(other) == len(node) + 1 for other in below), len(childless),
                      sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o), ends))
    return sorted(nodes, key=str)


def test_prefix_tree_matches_search(spark):
    rnd = random.Random(5)
    # Invented conversations that share beginnings of all lengths around the block bounds.
    long = [("user" if i % 2 else "assistant", rnd.choice(["a b", "c", "", "d e f"])) for i in range(3 * BLOCK)]
    turns = {c: long[:rnd.choice([1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 3 * BLOCK])]
             + [("user", rnd.choice("xy"))] * rnd.randint(0, 2) for c in range(1, 50)}
    turns |= {c: [] for c in (0, 90)} | {c: turns[7] for c in range(60, 75)}
    rows = [(c, i, role or None, text or None) for c, row in turns.items() for i, (role, text) in enumerate(row)]
    tree = prefix_tree(spark.createDataFrame(rows + [(None, 1, "user", "left out")], TURNS),
                       spark.createDataFrame([(c,) for c in turns], "conv_id long"))
    ends = {}
    for row in tree.ends.collect():
        ends.setdefault(row.node, []).append(row.conv_id)
    got = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(ends.get(r.node, [])))
           for r in tree.nodes.collect()]
    assert sorted(got, key=str) == tree_by_search(turns)


def test_prefix_tree_of_nothing_and_of_empty_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_tree(nothing).nodes.count() == 0
    row = prefix_tree(nothing, spark.createDataFrame([(3,), (4,), (None,)], "conv_id long")).nodes.drop("node").collect()
    assert [tuple(r) for r in row] == [(3, 0, None, 2, 0, 1, 0)]


def test_prefix_tree_moves_no_texts(spark, tmp_path, monkeypatch):
    folders = iter(range(1000))
    monkeypatch.setattr("llm.common.work_dir", lambda _, name: str(tmp_path / f"{name}-{next(folders)}"))
    # Invented turns of random digits, which don't compress to a tenth of their size.
    rnd = random.Random(3)
    rows = [(c, t, "user", f"{rnd.getrandbits(300_000):x}") for c in range(10) for t in range(4)]
    assert prefix_tree(spark.createDataFrame(rows, TURNS)).nodes.count() == 41
    kept = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < kept < sum(len(text) for *_, text in rows) / 10


def test_words_of_digested_turns(spark):
    # Invented texts with blanks and characters that only look like blanks.
    texts = ["", " ", "a", " a", "a ", "\ta\x0bb\x0c\rc\n", "é\xa0ü x", "\x1c \x85 \u2003", "  a  b  ", "b\x08\x0e", None]
    rows = [(c, turn, None, text) for c, text in enumerate(texts) for turn in (None, 1, 1)[c % 2:]]
    got = {(r.conv_id, r.turn, r.words, r.text) for r in digested(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(c, turn, len(re.findall(WORD, text or "")), text or "" if turn else None) for c, turn, _, text in rows}


def test_rows_of_a_large_key_are_numbered_over_many_tasks(spark):
    rows = spark.range(2000).select(F.when(F.col("id") < 1500, 5).otherwise(F.col("id") % 40).alias("k"), (-F.col("id")).alias("v"))
    got = {}
    for row in numbered(rows.repartition(7), "k", F.col("v")).collect():
        got.setdefault(row.k, []).append((row.at, row.v))
    for found in got.values():
        assert [at for at, _ in sorted(found)] == list(range(len(found))) and sorted(found) == sorted(found, key=lambda r: r[1])
