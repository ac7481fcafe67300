"""Extension points for a caller's own Python logic, all Arrow-batched.

* ``udf_filter``     – a parameterised predicate over pandas Series (vectorized UDF);
* ``map_with_setup`` – a map with per-task setup and teardown (``mapInPandas``);
* ``flat_map``       – zero or more output rows per input row with a declared schema;
* ``per_key``        – a caller's class that sees all rows of a key in order;
* ``keyed_running_reduce`` – a caller's keyed reduce as a running fold, one output per
  row, split into sequence blocks so a hot key is spread over many tasks when the
  reduce is associative.

Built-in column expressions stay the fast path; these run Python on executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidal.operators.sequence import _BLK, plan_blocks, with_blocks


def udf_filter(df: DataFrame, predicate: Callable[..., pd.Series], param, cols: list[str]) -> DataFrame:
    """Rows for which ``predicate(param, *series)`` is true; false and null drop the row."""
    @F.pandas_udf(T.BooleanType())
    def keep(*series: pd.Series) -> pd.Series:
        return predicate(param, *series).astype("boolean")
    return df.where(F.coalesce(keep(*[F.col(c) for c in cols]), F.lit(False)))


def map_with_setup(df: DataFrame, setup: Callable[[], object], fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                   teardown: Callable[[object], None], schema: str) -> DataFrame:
    """Apply ``fn(resource, batch)`` with ``resource = setup()`` once per task, torn down even on failure."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            teardown(resource)
    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], id_col: str, schema: str,
             fields: list[str]) -> DataFrame:
    """Rows ``(id, pos, *item)`` for each ``item`` that ``fn(row)`` yields; ``pos`` is 1-based.

    ``fn`` runs as a table function joined to each row, so the rows it makes are never held together.
    """
    names = [f.name for f in T.StructType.fromDDL(schema)]

    class Items:
        def eval(self, *values):
            for pos, item in enumerate(fn(dict(zip(fields, values))), 1):
                yield pos, *item

    made = F.udtf(Items, returnType=T.StructType(T.StructType.fromDDL(schema).fields[1:]))
    return df.select(id_col, *fields).lateralJoin(made(*[F.col(name).outer() for name in fields])) \
        .select(F.col(id_col).alias(names[0]), *names[1:])


def per_key(df: DataFrame, handler: type, key: str, order: list[str], schema: str, *settings) -> DataFrame:
    """Rows that a caller's class makes of all rows of a key, seen one after the other in ``order``.

    A new object of ``handler`` serves each key: ``eval(row, *settings)`` gets each row and ``terminate()`` follows
    the last one; both may yield rows of ``schema``. Rows are not held in memory, but those of one key pass through
    one task.
    """
    rows = df.asTable().partitionBy(key).orderBy(*order)
    return F.udtf(handler, returnType=schema)(rows, *map(F.lit, settings))


def _local_fold(key_col: str, to_acc: Callable, reduce: Callable):
    def run(batches):
        last_key, acc = object(), None
        for pdf in batches:
            accs = []
            for key, blk, rec in zip(pdf[key_col].tolist(), pdf[_BLK].tolist(), pdf.to_dict("records")):
                value = to_acc(rec)
                if (key, blk) != last_key:
                    acc, last_key = value, (key, blk)
                else:
                    acc = reduce(acc, value)
                accs.append(acc)
            yield pdf.assign(_acc=accs)
    return run


def _carry(key_col: str, reduce: Callable):
    def run(batches):
        last_key, acc = object(), None
        for pdf in batches:
            carries, first = [], []
            for key, total in zip(pdf[key_col].tolist(), pdf["_tot"].tolist()):
                first.append(key == last_key)
                if key != last_key:
                    carries.append(None)
                    acc, last_key = total, key
                else:
                    carries.append(acc)
                    acc = reduce(acc, total)
            yield pdf[[key_col, _BLK]].assign(_carry=carries, _carried=first)
    return run


def _combine(reduce: Callable):
    def run(batches):
        for pdf in batches:
            out = [reduce(c, a) if carried else a
                   for c, a, carried in zip(pdf["_carry"].tolist(), pdf["_acc"].tolist(), pdf["_carried"].tolist())]
            yield pdf.drop(columns=["_carry", "_carried", "_acc"]).assign(_acc=out)
    return run


def keyed_running_reduce(df: DataFrame, key_col: str, order_col: str, to_acc: Callable[[dict], object],
                         reduce: Callable[[object, object], object], acc_type: str, out_col: str,
                         associative: bool = False) -> DataFrame:
    """Per key in order: the first row's accumulator unchanged, then ``reduce(acc, to_acc(row))``.

    With ``associative``, which a caller may set only if ``reduce`` is, the order is cut into sequence blocks: each
    ``(key, block)`` run is folded locally, block totals are folded per key on a small
    table, and each row combines its block's carry-in with its local value. Otherwise
    each key is folded in one sorted pass. Memory per task stays at one batch.
    """
    plan = plan_blocks(df, order_col) if associative else None
    pre = with_blocks(df, order_col, plan) if plan else df.withColumn(_BLK, F.lit(0).cast("long"))
    base_schema = pre.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    local = (pre.repartition(key_col, _BLK).sortWithinPartitions(key_col, _BLK, order_col)
                .mapInPandas(_local_fold(key_col, to_acc, reduce), f"{base_schema}, _acc {acc_type}"))
    if plan is None:
        return local.withColumnRenamed("_acc", out_col).drop(_BLK)
    totals = local.groupBy(key_col, _BLK).agg(F.max_by("_acc", order_col).alias("_tot"))
    carry = (totals.repartition(key_col).sortWithinPartitions(key_col, _BLK)
                   .mapInPandas(_carry(key_col, reduce), f"{key_col} {dict(pre.dtypes)[key_col]}, "
                                                         f"{_BLK} bigint, _carry {acc_type}, _carried boolean"))
    joined = local.join(carry, [key_col, _BLK])
    out_schema = f"{base_schema}, _acc {acc_type}"
    return joined.mapInPandas(_combine(reduce), out_schema).withColumnRenamed("_acc", out_col).drop(_BLK)
