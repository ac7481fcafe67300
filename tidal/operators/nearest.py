"""The nearest event of the other side: an as-of join that looks back and ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidal.operators.sequence import BlockPlan, plan_blocks, with_blocks, _BLK


def nearest_counterparts(left: DataFrame, right: DataFrame, key: str, time: str, event: str,
                         plan: BlockPlan | None = None) -> DataFrame:
    """Each event of both sides with the other side's event of the same key that is nearest in time.

    Inputs have a text ``key``, integer ``time`` and a unique integer ``event``, all not null. The result has
    these, ``is_left``, and the counterpart's event and time as ``other_event`` and ``other_time``, null where the
    other side has no event of the key. Ties go to the earlier time, then to the smaller event.

    Time is cut into blocks of bounded size. Within a block of a key, each event sees the last event of the
    other side before it and the first after it; the blocks' own last and first events carry over to the others.
    So events are never compared in pairs, and a key with most of the events is spread over all blocks.
    """
    both = left.select(F.lit(True).alias("is_left"), key, time, event) \
        .unionByName(right.select(F.lit(False).alias("is_left"), key, time, event))
    rows = with_blocks(both, time, plan or plan_blocks(both, time)).repartition(_BLK)

    def seen(side: bool, ahead: bool) -> Column:
        """The events of a side, so that the greatest (or ahead: the least) is the one to take."""
        return F.when(F.col("is_left") == side, F.struct(time, (F.col(event) if ahead else -F.col(event)).alias("e")))

    within = Window.partitionBy(key, _BLK).orderBy(time)
    back = within.rangeBetween(Window.unboundedPreceding, 0)
    ahead = within.rangeBetween(0, Window.unboundedFollowing)
    rows = rows.withColumns({
        "before_l": F.max(seen(True, False)).over(back), "before_r": F.max(seen(False, False)).over(back),
        "after_l": F.min(seen(True, True)).over(ahead), "after_r": F.min(seen(False, True)).over(ahead)})

    blocks = rows.groupBy(key, _BLK).agg(
        F.max(seen(True, False)).alias("last_l"), F.max(seen(False, False)).alias("last_r"),
        F.min(seen(True, True)).alias("first_l"), F.min(seen(False, True)).alias("first_r"))
    order = Window.partitionBy(key).orderBy(_BLK)
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    carried = blocks.select(key, _BLK, *[F.max(f"last_{s}").over(earlier).alias(f"earlier_{s}") for s in "lr"],
                            *[F.min(f"first_{s}").over(later).alias(f"later_{s}") for s in "lr"])

    def other(name: str) -> Column:
        return F.when(F.col("is_left"), F.col(f"{name}_r")).otherwise(F.col(f"{name}_l"))

    found = rows.join(carried, [key, _BLK]).select(
        "is_left", key, time, event, F.coalesce(other("before"), other("earlier")).alias("b"),
        F.coalesce(other("after"), other("later")).alias("a"))
    nearer_before = F.col("a").isNull() | (F.col(time) - F.col(f"b.{time}") <= F.col(f"a.{time}") - F.col(time))
    take_before = F.col("b").isNotNull() & nearer_before
    return found.select(
        "is_left", key, time, event, F.when(take_before, -F.col("b.e")).otherwise(F.col("a.e")).alias("other_event"),
        F.when(take_before, F.col(f"b.{time}")).otherwise(F.col(f"a.{time}")).alias("other_time"))
