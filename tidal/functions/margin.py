"""The wallet margin formula and its fold, as JVM-side column expressions.

The formula takes a recharge balance ``v`` through fixed rates, in double arithmetic
and in exactly this operation order (the rates are parameters with these defaults):

    g = (v / 0.9) / 100
    n = g - g * 0.3 * 0.3
    f = (n - n * 0.95) - g * 0.3 * (1 - 0.3)

``f`` is linear up to rounding: f(v) ~ c * v with c = -329/180000. The fold of a
sequence x1..xk is a1 = x1 and ai = f(a(i-1)) + f(xi); it is not a sum and depends
on order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest positive double (subnormal), 2**-1074.
_TINY = 4.9406564584124654e-324


@dataclass(frozen=True)
class Rates:
    """Rates of the margin formula: divisor, scale, fee rate and keep rate."""
    divisor: float = 0.9
    scale: float = 100.0
    fee: float = 0.3
    keep: float = 0.95


DEFAULT_RATES = Rates()


def margin(v: Column, rates: Rates = DEFAULT_RATES) -> Column:
    """f(v) as a column expression, in the formula's own operation order."""
    g = (v / F.lit(rates.divisor)) / F.lit(rates.scale)
    n = g - g * F.lit(rates.fee) * F.lit(rates.fee)
    return (n - n * F.lit(rates.keep)) - g * F.lit(rates.fee) * (F.lit(1.0) - F.lit(rates.fee))


def margin_py(v: float, rates: Rates = DEFAULT_RATES) -> float:
    """The same formula on Python floats (IEEE doubles), for factors and checks."""
    g = (v / rates.divisor) / rates.scale
    n = g - g * rates.fee * rates.fee
    return (n - n * rates.keep) - g * rates.fee * (1.0 - rates.fee)


def margin_factor(rates: Rates = DEFAULT_RATES) -> float:
    """The linear factor c with f(v) ~ c * v."""
    return margin_py(1.0, rates)


def margin_rate_exact(rates: Rates = DEFAULT_RATES) -> float:
    """c written from the rates without the intermediate roundings (-329/180000 by default)."""
    g = 1.0 / rates.divisor / rates.scale
    n = g * (1.0 - rates.fee * rates.fee)
    return n * (1.0 - rates.keep) - g * rates.fee * (1.0 - rates.fee)


def fold_lookback(max_abs_balance: float, rates: Rates = DEFAULT_RATES) -> int:
    """Rows of history that determine a fold value exactly.

    A value k rows back reaches the current fold scaled by about |c|**k. Once that
    falls below the smallest subnormal double for the largest balance present, the
    older rows (and the wrong seed a truncated fold starts from) can no longer change
    a single bit, so folding the last ``depth`` rows equals the full serial fold.
    """
    c = abs(margin_factor(rates))
    if not c < 1.0:
        raise ValueError("the margin fold has unbounded memory when |f(1)| >= 1")
    if c == 0.0:
        return 2
    top = max(abs(max_abs_balance), 1.0)
    if not math.isfinite(top):
        top = 1.8e308
    depth = (math.log(top) - math.log(_TINY)) / -math.log(c)
    return int(math.ceil(depth)) + 4


def fold_expr(values: Column, rates: Rates = DEFAULT_RATES) -> Column:
    """Fold of an array of balances: seed with the first, then acc = f(acc) + f(x)."""
    return F.aggregate(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
                       F.element_at(values, 1),
                       lambda acc, x: margin(acc, rates) + margin(x, rates))
