"""The prefix tree of conversations: which share their first turns, and what storing those once saves.

Texts are read once, for their digests and their numbers of words; only those are moved between tasks. A
prefix's digest is the exclusive or of its turns' digests, each of which includes the turn's place: 128 bits.

Most beginnings belong to one conversation alone, and all there is to know of them stands in its own turns.
Only the shared ones are joined with their members again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.common import numbered, saved

#: Turns of a conversation that are summed up in one go; a long conversation is spread over many tasks.
BLOCK = 8
NODE = ["x", "y"]


class Tree(NamedTuple):
    """``nodes`` as ``prefix_tree`` describes them, and for each conversation the node it ends at (conv_id, node)."""
    nodes: DataFrame
    ends: DataFrame


def word_count(text: Column) -> Column:
    """The number of words (``WORD``) in each text: bytes that are no blank, after a blank or at the start."""
    def count(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.int64())
        texts = texts.cast(pa.large_string())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
        starts[firsts] = inside[firsts]
        return pa.array(np.diff(np.searchsorted(np.flatnonzero(starts), bounds)).astype(np.int64))

    return F.arrow_udf(count, "long")(text)


def digested(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their digest (x, y) and ``words``, saved without most texts.

    Role and text stay only where a conversation has several rows of one turn, which they put in order.
    """
    texts = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    turns = turns.where("conv_id is not null")
    tied = saved(turns.groupBy(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn")).agg(F.count("*").alias("_rows"))
                 .where("_rows > 1"), "tied")
    rows = turns.select("conv_id", "turn", *[text.alias(name) for name, text in zip(("role", "text"), texts)],
                        F.xxhash64(*texts).alias("x"), F.xxhash64(F.lit("y"), *texts).alias("y"),
                        word_count(texts[1]).alias("words"))
    if tied.isEmpty():
        kept = [F.lit(None).cast("string").alias(name) for name in ("role", "text")]
    else:
        rows = rows.join(tied, (F.col("conv_id") == F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn")), "left")
        kept = [F.when(F.col("_rows").isNotNull(), F.col(name)).alias(name) for name in ("role", "text")]
    return saved(rows.select("conv_id", "turn", *kept, "x", "y", "words"), "digested")


def in_order(turns: DataFrame) -> DataFrame:
    """Digested turns with ``at``, their place in their conversation from 0."""
    return numbered(turns, "conv_id", F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"))


def beginnings(turns: DataFrame) -> DataFrame:
    """For each turn of ``in_order`` the beginning that it ends.

    (conv_id, x, y, up_x, up_y, depth, words, said, last): digests of all turns up to it and of those before it,
    the words in it and before it, and 1 for the last turn of its conversation.
    """
    place = [F.xxhash64("at", "x", "y").alias("x"), F.xxhash64(F.lit("y"), "at", "x", "y").alias("y")]
    rows = turns.select("conv_id", "at", F.floor(F.col("at") / BLOCK).alias("block"), *place, "words")
    upto = Window.partitionBy("conv_id", "block").orderBy("at")
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("words").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    others = blocks.select(
        "conv_id", "block", F.bit_xor("x").over(before).alias("from_x"), F.bit_xor("y").over(before).alias("from_y"),
        F.sum("words").over(before).alias("from_words"), F.lead("block").over(order).isNotNull().alias("more")) \
        .where("more or block > 0")
    summed = rows.select(
        "conv_id", "block", "at", "words", F.col("x").alias("own_x"), F.col("y").alias("own_y"),
        F.bit_xor("x").over(upto).alias("x"), F.bit_xor("y").over(upto).alias("y"),
        F.sum("words").over(upto).alias("said"), F.lead("at").over(upto).isNull().alias("last"))
    start = {name: F.coalesce(f"from_{name}", F.lit(0)) for name in ("x", "y", "words")}
    node = {name: F.col(name).bitwiseXOR(start[name]) for name in NODE}
    return summed.join(others, ["conv_id", "block"], "left").select(
        "conv_id", *[node[name].alias(name) for name in NODE],
        *[node[name].bitwiseXOR(F.col(f"own_{name}")).alias(f"up_{name}") for name in NODE],
        (F.col("at") + 1).alias("depth"), "words", (F.col("said") - F.col("words") + start["words"]).alias("said"),
        (F.col("last") & ~F.coalesce("more", F.lit(False))).cast("long").alias("last"))


def below_shared(turns: DataFrame, shared: DataFrame) -> DataFrame:
    """n_leaves and saved_tokens of each node (x, y) that several conversations share.

    A conversation owns the nodes of which it is the smallest member: the end of its path. So sums over a subtree
    are sums over member conversations, of what each owns and of the words before that.
    """
    owners = shared.select(*NODE, F.col("conv_id").alias("owner"), "childless")
    members = saved(turns.select("conv_id", *NODE, "words", "said", "last").join(owners, NODE), "members")
    owned = F.col("owner") == F.col("conv_id")
    own = members.groupBy("conv_id").agg(
        F.coalesce(F.min(F.when(owned, F.col("said"))), F.max(F.col("said") + F.col("words"))).alias("before"),
        F.min(F.when(F.col("last") == 1, (owned & F.col("childless")).cast("long")).otherwise(1)).alias("leaf"))
    return members.join(own, "conv_id").groupBy(*NODE).agg(
        F.sum("leaf").alias("n_leaves"),
        (F.sum("before") - F.max(F.when(owned, F.col("before"))) - (F.count("*") - 1) * F.max("said")).alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree of all distinct beginnings of conversations, from ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn`` (null first; ties by role, then text); a null role or text counts as empty, and
    rows without conv_id are left out. Turns from ``digested`` are taken as they are. ``conversations`` (conv_id)
    adds those without turns. Nodes: node (digest), conv_id (smallest member), depth (turns), parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes at or below it) and saved_tokens: the words spared at
    or below it by storing each node's last text once instead of once a member. Each conversation is a member of
    the root, which has depth 0. No conversations: no nodes.
    """
    if "words" not in turns.columns:
        turns = digested(turns)
    turns = saved(beginnings(in_order(turns)), "beginnings")
    lasts = turns.where("last = 1").select("conv_id", *NODE)
    ids = lasts.select("conv_id")
    if conversations is not None:
        ids = saved(ids.union(conversations.select("conv_id").where("conv_id is not null")).distinct(), "conversations")
    root, members = ids.agg(F.min("conv_id"), F.count("*")).first()

    nodes = turns.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (F.sum("last") == F.count("*")).alias("childless"),
        *[F.max(name).alias(name) for name in ("up_x", "up_y", "depth", "words")])
    nodes = saved(nodes, "nodes")
    shared = saved(nodes.where("n_convs > 1"), "shared")
    parents = shared.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent"))
    # A node whose parent isn't shared has the same only member as its parent.
    nodes = saved(nodes.join(parents, ["up_x", "up_y"], "left"), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")) \
        .agg(F.count("*").alias("n_children"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    number = F.lit(0).cast("long")
    parent = F.when(F.col("depth") == 1, F.lit(root).cast("long")).otherwise(F.coalesce("parent", "conv_id"))
    nodes = nodes.withColumn("parent_conv_id", parent)
    lone = nodes.where("n_convs = 1").withColumns({
        "n_children": (~F.col("childless")).cast("long"), "n_leaves": number + 1, "saved_tokens": number})
    several = nodes.where("n_convs > 1").join(below_shared(turns, shared), NODE).join(children, NODE, "left").fillna(0, ["n_children"])
    top = nodes.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"), F.greatest(F.count_if("childless"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("words")), number).alias("saved_tokens")).withColumns({
            "x": number, "y": number, "conv_id": F.lit(root).cast("long"), "depth": number,
            "parent_conv_id": F.lit(None).cast("long"), "n_convs": F.lit(members).cast("long")}).where("n_convs > 0")
    node = F.struct(*NODE).alias("node")
    found = [part.select(node, *columns) for part in (top, lone, several)]
    ends = ids.join(lasts, "conv_id", "left") \
        .select("conv_id", F.struct(*[F.coalesce(name, number).alias(name) for name in NODE]).alias("node"))
    return Tree(found[0].union(found[1]).union(found[2]), ends)
