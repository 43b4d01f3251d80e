"""Recursive exponential smoothing per ticker.

``y = (1 - a) * y_prev + a * x`` has no window-function form in Spark: each
value depends on the previous *output*.  It runs in pandas inside the tasks,
over each ticker's series in date order, with the rules the indicators need:

* the seed is the first non-null input (never an average of the first rows);
* a null input repeats the previous output, and after ``g`` nulls the next
  value is ``(k * y + a * x) / (k + a)`` with ``k = (1 - a) ** (g + 1)``;
* when ``x`` equals the previous output the output is left untouched, so a
  flat series stays exactly flat;
* ``min_periods`` hides early output while the recursion still runs.

These are the rules of pandas' ``ewm(adjust=False)``, which does the work.

Plan shape.  The input is explicitly hash-partitioned by ticker and sorted
by (ticker, order) within partitions; when the windows that computed the
inputs already partition by ticker, Spark drops the repartition as
redundant and the sort is already satisfied, so the smoothing adds neither
a shuffle nor a sort.  A ``mapInArrow`` sweep then reads each partition's
Arrow batches in order: every ticker completed within a batch is smoothed
with one vectorised ``groupby(...).ewm`` call per series, and the rows of a
ticker that continues into the next batch are carried over.  A task holds at
most one batch plus one ticker's daily series, which is bounded by the
number of trading days in its history, not by the size of the data set.
Only the smoothed inputs become pandas series; every other column stays
Arrow data and passes through unchanged, so nothing is joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


@dataclass(frozen=True)
class Smoothing:
    """One smoothed output column.

    ``source`` is an input column, or a pair ``(a, b)`` meaning ``a - b`` of
    two columns available at that point (inputs or earlier outputs).
    """

    output: str
    source: str | tuple[str, str]
    alpha: float
    min_periods: int = 0


@dataclass(frozen=True)
class Previous:
    """The previous row's value of ``source`` within the same key (null on the key's first row).

    ``source`` follows the same rules as in :class:`Smoothing`, so it can name
    a difference of two smoothed outputs.
    """

    output: str
    source: str | tuple[str, str]


@dataclass(frozen=True)
class Trailing:
    """The largest value (``max``) or the number of values (``count``) of ``source`` among the key's last ``rows`` rows; nulls are skipped."""

    output: str
    source: str
    rows: int
    what: str


def span_alpha(span: int) -> float:
    """Smoothing factor of an exponential average over ``span`` periods: 2 / (span + 1)."""
    return 2.0 / (span + 1.0)


def smooth_per_ticker(
    rows: DataFrame,
    steps: tuple[Smoothing | Previous | Trailing, ...] | list[Smoothing | Previous | Trailing],
    order_col: str,
    key: str = "ticker",
) -> DataFrame:
    """Append one double column per step, computed per ``key`` in ``order_col`` order.

    All input columns are passed through unchanged; output rows come out in
    (key, order) order within each partition, which keeps the ticker
    partitioning for whatever follows.
    """
    plan = [
        (s.output, s.source, float(s.alpha), int(s.min_periods))
        if isinstance(s, Smoothing)
        else (s.output, s.source, s.what, s.rows)
        if isinstance(s, Trailing)
        else (s.output, s.source, None, None)
        for s in steps
    ]
    added = [output for output, _, _, _ in plan]
    fields = [f for f in rows.schema.fields if f.name not in added]
    schema = StructType(fields + [StructField(name, DoubleType(), True) for name in added])
    columns = [f.name for f in fields]
    sources = {c for _, source, _, _ in plan for c in ([source] if isinstance(source, str) else source)} - set(added)

    # Closures over plain values only: they ship to the Python workers by
    # value, so executors need pandas but not this package.
    def key_codes(table: pa.Table) -> np.ndarray:
        encoded = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        return encoded.indices.to_numpy(zero_copy_only=False)

    def smooth(table: pa.Table, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        series = {c: pd.Series(table[c].to_numpy(), dtype="float64") for c in sources}
        for output, source, alpha, min_periods in plan:
            values = series[source] if isinstance(source, str) else series[source[0]] - series[source[1]]
            by_key = values.groupby(codes, sort=False)
            if alpha is None:
                series[output] = by_key.shift(1)
                continue
            if isinstance(alpha, str):
                swept = by_key.rolling(min_periods, min_periods=0 if alpha == "count" else 1).agg(alpha)
            else:
                swept = by_key.ewm(alpha=alpha, adjust=False, min_periods=min_periods).mean()
            series[output] = swept.reset_index(level=0, drop=True).sort_index()
        table = table.select(columns)
        for output in added:
            table = table.append_column(output, pa.array(series[output].to_numpy(), pa.float64(), from_pandas=True))
        yield from table.combine_chunks().to_batches()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*carried, batch])
            codes = key_codes(table)
            done = int(np.argmax(codes == codes[-1]))  # rows are sorted, so the last ticker's come last
            if done:
                yield from smooth(table.slice(0, done), codes[:done])
            carried = table.slice(done).to_batches()
        if carried:
            table = pa.Table.from_batches(carried)
            yield from smooth(table, key_codes(table))

    clustered = rows.repartition(key).sortWithinPartitions(key, order_col)
    return clustered.mapInArrow(sweep, schema=schema)
