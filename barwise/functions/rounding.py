"""Two-decimal rounding rules as native column expressions.

Prices and indicators are rounded by two different rules, and neither is
Spark's ``round`` (half up) nor ``bround`` (half even on the decimal text):

* ``round_prices``: the multiple of 0.01 nearest to the *exact binary value*
  of the double; only an exact tie goes to the even hundredth.  2.675 is
  stored as 2.67499999..., so it gives 2.67.  This is how the price cleaner
  rounds landed quotes.
* ``round_indicators``: scale by 100 in double precision, round half to even,
  unscale.  2.675 * 100 is 267.5 exactly in doubles, so it gives 2.68.  This
  is how every indicator column is rounded.

Both stay inside whole-stage code generation (no UDF).  Null and NaN give
null, and -0.0 is normalised to 0.0 so equal values hash equally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitter for doubles: 2**27 + 1.  Splitting x into a 26-bit head
# and a tail lets the error of x * 100 be recovered exactly (Dekker, 1971).
_SPLITTER = 134217729.0


def clean_double(c: Column | str) -> Column:
    """The double value with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def round_indicators(c: Column | str) -> Column:
    """Round to 2 decimals: ``rint(x * 100) / 100`` (half to even on the scaled double)."""
    x = clean_double(c)
    return F.rint(x * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def round_prices(c: Column | str) -> Column:
    """Round to the hundredth nearest to the exact binary value of ``x``.

    ``p = x * 100`` is correctly rounded, so ``rint(p)`` is already right
    unless ``p`` lands exactly on ``k + 0.5``.  In that case the true product
    may lie just above or below the tie; its rounding error ``e`` is
    recovered exactly with a Veltkamp split of ``x`` and decides the
    direction.  An exact tie (``e == 0``) goes to the even integer.
    """
    x = clean_double(c)
    p = x * F.lit(100.0)
    split = x * F.lit(_SPLITTER)
    hi = split - (split - x)
    err = (hi * F.lit(100.0) - p) + (x - hi) * F.lit(100.0)
    is_tie = (p - F.floor(p)) == F.lit(0.5)
    scaled = F.when(is_tie & (err != F.lit(0.0)), p + F.lit(0.5) * F.signum(err)).otherwise(F.rint(p))
    return scaled / F.lit(100.0) + F.lit(0.0)
