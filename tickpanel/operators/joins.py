"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by these helpers. The
# sides they are used for hold one row per date, per model or per group of a
# small grouping; the check keeps a surprise from being shipped to every
# executor, and a larger side falls back to a shuffle join.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting runs the (small) plan once; callers pass sides whose size does
    not grow with the bar data, such as one row per trading date.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result (a bound, a total, a mean) to every row of ``df``.

    The one-row side is computed first and its values enter ``df``'s plan as
    typed constants, so no join is planned at all.
    """
    rows = one_row.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    r = rows[0]
    return df.select("*", *[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in one_row.schema.fields])
