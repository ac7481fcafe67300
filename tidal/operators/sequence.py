"""Order-dependent results without funnelling a key (or the whole input) into one task.

Running counts, leaders, watermarks and dense row numbers all depend on an arrival
order. A window partitioned only by key sends a hot key to a single task, and an
unpartitioned window sends everything there. These operators cut the order column
into *sequence blocks* of bounded size instead:

1. a pre-pass cuts the order column into equal-width blocks and cuts stretches that hold
   too many rows again, so that a block's rows are bounded however ids are spread;
2. the exact order-dependent value is computed inside each ``(key, block)`` group,
   whose size is bounded by the block size however hot the key is;
3. each group's total goes into a small per-block table (one row per key and block),
   whose prefix over blocks gives every block its carry-in;
4. the carry-in is joined back on ``(key, block)``; adaptive execution broadcasts the
   small table when its measured size allows, and shuffles it otherwise.

Order columns are integers that rise with arrival (line ids, click ids, pay ids).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20
_BLK = "_seq_blk"
#: Block numbers are the stretch number times this, plus the block within the stretch.
_STRETCH = 1 << 40


@dataclass(frozen=True)
class BlockPlan:
    """``stretches`` of the order column as (first value, block width), ascending; about ``blocks`` blocks hold ``rows``."""
    stretches: tuple[tuple[int, int], ...]
    blocks: int
    rows: int


def plan_blocks(df: DataFrame, order_col: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                min_blocks: int | None = None) -> BlockPlan:
    """Blocks over the order column of about ``block_rows`` rows each, and at most twice the mean.

    Only rows that share one order value can't be cut. Ids spread evenly need one count; each
    further pass at least halves the blocks of a crowded stretch.
    """
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                 F.count(order_col).alias("n")).first()
    if row is None or row["n"] == 0:
        return BlockPlan(((0, 1),), 1, 0)
    if min_blocks is None:
        min_blocks = 4 * df.sparkSession.sparkContext.defaultParallelism
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    blocks = max(1, min(n, max(math.ceil(n / block_rows), min_blocks)))
    mean = math.ceil(n / blocks)
    stretches = {lo: (hi - lo) // blocks + 1}
    while True:
        plan = BlockPlan(tuple(sorted(stretches.items())), blocks, n)
        crowded = (df.where(F.col(order_col).isNotNull()).groupBy(block_of(order_col, plan).alias("b"))
                     .agg(F.count(F.lit(1)).alias("n"), F.min(order_col).alias("lo"), F.max(order_col).alias("hi"))
                     .where((F.col("n") > 2 * mean) & (F.col("lo") < F.col("hi"))).orderBy("b").collect())
        if not crowded:
            return plan
        for run in _neighbours(crowded):
            number, last = divmod(run[-1]["b"], _STRETCH)
            start, width = plan.stretches[number]
            after = start + (last + 1) * width
            if number + 1 == len(plan.stretches) or after < plan.stretches[number + 1][0]:
                stretches.setdefault(after, width)
            first, end = int(run[0]["lo"]), int(run[-1]["hi"])
            stretches[first] = (end - first) // math.ceil(sum(r["n"] for r in run) / mean) + 1


def _neighbours(blocks: list) -> list[list]:
    """Blocks in order, grouped into runs of adjacent numbers."""
    runs: list[list] = []
    for block in blocks:
        if runs and runs[-1][-1]["b"] + 1 == block["b"]:
            runs[-1].append(block)
        else:
            runs.append([block])
    return runs


def block_of(order_col: str, plan: BlockPlan) -> Column:
    """Block number of each row; numbers rise with the order column but leave gaps."""
    def within(number: int) -> str:
        start, width = plan.stretches[number]
        return f"{number * _STRETCH}L + (`{order_col}` - ({start})) div {width}"
    cases = " ".join(f"WHEN `{order_col}` >= {plan.stretches[i][0]} THEN {within(i)}"
                     for i in range(len(plan.stretches) - 1, 0, -1))
    return F.expr(f"CASE {cases} ELSE {within(0)} END" if cases else within(0))


def with_blocks(df: DataFrame, order_col: str, plan: BlockPlan) -> DataFrame:
    return df.withColumn(_BLK, block_of(order_col, plan))


def dense_index(df: DataFrame, order_col: str, out_col: str = "idx",
                block_rows: int = DEFAULT_BLOCK_ROWS, plan: BlockPlan | None = None,
                tie_cols: list[str] | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... by an integer order column (ties broken by ``tie_cols``), in parallel.

    Row numbers are local to each block; block sizes go into a table of one row per
    block whose running sum gives each block's offset.
    """
    plan = plan or plan_blocks(df, order_col, block_rows)
    pre = with_blocks(df, order_col, plan)
    local = pre.withColumn("_loc", F.row_number().over(
        Window.partitionBy(_BLK).orderBy(order_col, *(tie_cols or []))))
    sizes = local.groupBy(_BLK).agg(F.max("_loc").alias("_n"))
    offsets = sizes.select(_BLK, F.coalesce(F.sum("_n").over(
        Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(offsets, _BLK)
                 .withColumn(out_col, (F.col("_off") + F.col("_loc") - 1).cast("long"))
                 .drop(_BLK, "_loc", "_off"))


def running_count(df: DataFrame, keys: list[str], order_cols: list[str], out_col: str,
                  block_col: str | None = None, distinct_order: bool = False,
                  block_rows: int = DEFAULT_BLOCK_ROWS, plan: BlockPlan | None = None,
                  keep_block: bool = False) -> DataFrame:
    """Per key, the number of rows at or before each row in order (keys must be non-null).

    ``block_col`` is the integer column the blocks are cut on (default: the first order
    column). With ``distinct_order`` rows sharing an order value are one row (repeated
    deliveries): they count once and only the first copy is returned. Rows are shuffled
    once, by key and block (blocks are bounded, so a hot key cannot skew it); the windows,
    the totals and the join with the carry-ins reuse that partitioning. ``keep_block`` keeps
    the block column for a following order-dependent step (``prefix_max``).
    """
    block_col = block_col or order_cols[0]
    plan = plan or plan_blocks(df, block_col, block_rows)
    # The join leaves out null keys and blocks; left out here, both its sides stay alike and share one shuffle.
    present = reduce(Column.__and__, [F.col(name).isNotNull() for name in (*keys, _BLK)])
    pre = with_blocks(df, block_col, plan).where(present)
    w = Window.partitionBy(*keys, _BLK).orderBy(*order_cols)
    if distinct_order:
        last = order_cols[-1]
        pre = (pre.withColumn("_prev", F.lag(last).over(w))
                  .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(last))).drop("_prev"))
    local = pre.withColumn("_loc", F.row_number().over(w).cast("long"))
    totals = local.groupBy(*keys, _BLK).agg(F.max("_loc").alias("_tot"))
    carry = totals.select(*keys, _BLK, F.coalesce(F.sum("_tot").over(
        Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    counted = (local.join(carry, [*keys, _BLK])
                    .withColumn(out_col, F.col("_off") + F.col("_loc"))
                    .drop("_loc", "_off"))
    return counted if keep_block else counted.drop(_BLK)


def prefix_max(df: DataFrame, order_col: str, value: Column, out_col: str,
               groups: list[str] | None = None, exclusive: bool = False,
               block_rows: int = DEFAULT_BLOCK_ROWS, plan: BlockPlan | None = None) -> DataFrame:
    """Running maximum of ``value`` in order of ``order_col`` (per ``groups`` if given).

    ``exclusive`` takes the maximum over rows with a strictly smaller order value, so
    rows that share an order value get the same result and do not see each other.
    ``value`` may be a struct, compared field by field. If ``df`` already carries the
    block column (``running_count(..., keep_block=True)`` with the same plan), it is used
    as is, and ``df`` is computed and shuffled once for both the rows and the blocks' maxima.
    """
    groups = groups or []
    if _BLK in df.columns:
        pre = df.repartition(*groups, _BLK).withColumn("_val", value)  # the value repeats columns: add it after the shuffle
    else:
        plan = plan or plan_blocks(df, order_col, block_rows)
        pre = with_blocks(df, order_col, plan).withColumn("_val", value)
    w = Window.partitionBy(*groups, _BLK).orderBy(order_col)
    frame = (w.rangeBetween(Window.unboundedPreceding, -1) if exclusive
             else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = pre.withColumn("_loc", F.max("_val").over(frame))
    per_block = local.groupBy(*groups, _BLK).agg(F.max("_val").alias("_bmax"))
    carry = per_block.select(*groups, _BLK, F.max("_bmax").over(
        Window.partitionBy(*groups).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    ).alias("_prev"))
    return (local.join(carry, [*groups, _BLK])
                 .withColumn(out_col, F.greatest("_loc", "_prev"))
                 .drop(_BLK, "_val", "_loc", "_prev"))
