"""The margin fold a1 = x1, ai = f(a(i-1)) + f(xi), computed in parallel and exactly.

The fold is serial by definition, but its memory is short: a value k rows back is
scaled by about |c|**k (c = f(1) ~ -0.0018). ``fold_lookback`` gives the depth past
which older rows cannot change a single bit of the result, derived from the rates
and the largest balance present. Each output therefore needs only its last ``depth``
balances:

* per-row trace: rows get a dense index, are cut into index blocks, and each block
  also receives the ``depth - 1`` rows before it (a halo); the sorted rows of a block
  are then folded as many short chains stepped together;
* final value: a distributed top-``depth`` by order (TakeOrderedAndProject);
* per key: a per-key top-``depth`` whose limit runs before the shuffle
  (WindowGroupLimit), so a hot key ships at most ``depth`` rows per map task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidal.functions.margin import DEFAULT_RATES, Rates, fold_expr, fold_lookback, margin_py
from tidal.operators.sequence import DEFAULT_BLOCK_ROWS, dense_index, plan_blocks


def lookback_for(df: DataFrame, value_col: str, rates: Rates = DEFAULT_RATES) -> int:
    top = df.agg(F.max(F.abs(value_col))).first()[0]
    return fold_lookback(float(top) if top is not None else 0.0, rates)


def fold_chains(values: np.ndarray, skip: int, depth: int, rates: Rates = DEFAULT_RATES) -> np.ndarray:
    """The fold after each of ``values`` from place ``skip`` on.

    The places are cut into chains of ``depth`` rows that are stepped together, each from
    ``depth - 1`` rows before its first place, or from the first value where there are fewer.
    """
    chains = -(-(len(values) - skip) // depth)
    places = skip + depth * np.arange(chains) - (depth - 1)
    terms = margin_py(values, rates)
    acc, folds = values[np.maximum(places, 0)], np.empty((chains, depth))
    for step in range(2 * depth - 1):
        if step:
            at = np.clip(places + step, 0, len(values) - 1)
            acc = np.where(at > 0, margin_py(acc, rates) + terms[at], values[0])
        if step >= depth - 1:
            folds[:, step - depth + 1] = acc
    return folds.ravel()[:len(values) - skip]


def _scan_blocks(value_col: str, out_col: str, rates: Rates, depth: int):
    """Folds over rows sorted by (block, index); a block starts with its halo rows."""
    def scan(batches):
        block, before = None, np.empty(0)
        for pdf in batches:
            blocks, values = pdf["_fb"].to_numpy(), pdf[value_col].to_numpy(float)
            starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            folds = np.empty(len(blocks))
            for low, high in zip(starts, starts[1:]):
                if low == high:
                    continue
                if blocks[low] != block:
                    block, before = blocks[low], np.empty(0)
                known = np.concatenate([before, values[low:high]])
                folds[low:high] = fold_chains(known, len(before), depth, rates)
                before = known[-(depth - 1):]
            out = pdf.assign(**{out_col: folds})
            yield out[~out["_halo"]].drop(columns=["_fb", "_halo", "_idx"])
    return scan


def fold_trace(kept: DataFrame, order_col: str, value_col: str, out_col: str = "fold",
               rates: Rates = DEFAULT_RATES, depth: int | None = None,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per input row with the fold after it, in order of ``order_col`` (unique).

    Rows are numbered densely and cut into index blocks of at least ``depth`` rows; each
    block also receives the ``depth - 1`` rows before it. A sorted block is folded as many
    short chains at once, each seeded ``depth - 1`` rows early; after so many steps the
    seed can no longer change a bit, so every row's value equals the full serial fold.
    """
    depth = depth or lookback_for(kept, value_col, rates)
    plan = plan_blocks(kept, order_col, block_rows)
    indexed = dense_index(kept, order_col, "_idx", plan=plan)
    size = max(math.ceil(max(plan.rows, 1) / plan.blocks), depth)
    blocked = indexed.withColumn("_fb", F.expr(f"_idx div {size}")).withColumn("_halo", F.lit(False))
    halo = (blocked.where(F.expr(f"_idx % {size} >= {size - (depth - 1)}"))
                   .withColumn("_fb", F.col("_fb") + 1).withColumn("_halo", F.lit(True)))
    both = blocked.unionByName(halo)
    schema = StructType([f for f in both.schema.fields if f.name not in ("_fb", "_halo", "_idx")]
                        + [StructField(out_col, DoubleType())])
    return (both.repartition("_fb").sortWithinPartitions("_fb", "_idx")
                .mapInPandas(_scan_blocks(value_col, out_col, rates, depth), schema))


def fold_final(kept: DataFrame, order_col: str, value_col: str, rates: Rates = DEFAULT_RATES,
               depth: int | None = None) -> DataFrame:
    """One row: ``kept_rows``, ``last_<order_col>`` and the final ``fold``; no row for empty input."""
    depth = depth or lookback_for(kept, value_col, rates)
    tail = (kept.orderBy(F.col(order_col).desc()).limit(depth)
                .select(F.lit(0).cast("long").alias("_n"),
                        F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")).alias("_t")))
    everything = kept.select(F.lit(1).cast("long").alias("_n"),
                             F.lit(None).cast("struct<o:bigint,v:double>").alias("_t"))
    agg = (tail.unionByName(everything)
               .agg(F.sum("_n").alias("kept_rows"), F.collect_list("_t").alias("_tail")))
    values = F.transform(F.array_sort("_tail"), lambda s: s["v"])
    return (agg.where(F.col("kept_rows") > 0)
               .select("kept_rows",
                       F.array_max(F.transform("_tail", lambda s: s["o"])).alias(f"last_{order_col}"),
                       fold_expr(values, rates).alias("fold")))


def fold_by_key(kept: DataFrame, key_col: str, order_col: str, value_col: str,
                rates: Rates = DEFAULT_RATES, depth: int | None = None) -> DataFrame:
    """Per key (NULL is a key): ``rows`` and the final ``fold`` over that key's rows in order."""
    depth = depth or lookback_for(kept, value_col, rates)
    newest = Window.partitionBy(key_col).orderBy(F.col(order_col).desc())
    tail = (kept.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= depth)
                .select(key_col, F.lit(0).cast("long").alias("_n"),
                        F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")).alias("_t")))
    everything = kept.select(key_col, F.lit(1).cast("long").alias("_n"),
                             F.lit(None).cast("struct<o:bigint,v:double>").alias("_t"))
    agg = (tail.unionByName(everything).groupBy(key_col)
               .agg(F.sum("_n").alias("rows"), F.collect_list("_t").alias("_tail")))
    values = F.transform(F.array_sort("_tail"), lambda s: s["v"])
    return agg.select(key_col, "rows", fold_expr(values, rates).alias("fold"))
