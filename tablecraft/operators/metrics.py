"""Grouped shares, rates, distributions, gaps to a peak, period changes and ratios of
per-period statistics; every aggregate is combined on the map side before its shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column
from tablecraft.operators.ranking import ranked_lists


def conditional_share(df: DataFrame, keys: Sequence[str], value: Column, condition: Column,
                      matched: str, total: str, ratio: str) -> DataFrame:
    """Per group: the sum of ``value`` over rows meeting ``condition``, the sum over
    all rows, and their ratio.

    Null values are skipped; a sum over no values is 0.  A false or null
    condition contributes to the total only.  The ratio is null when the
    total is 0.  One aggregate, partially combined on the map side.
    """
    return (
        df.groupBy(*[as_column(k) for k in keys])
        .agg(
            F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).alias(matched),
            F.coalesce(F.sum(value), F.lit(0)).alias(total),
        )
        .withColumn(ratio, F.try_divide(F.col(matched).cast("double"), F.col(total).cast("double")))
    )


def event_rate(df: DataFrame, keys: Sequence[str], event: Column, rows: str, events: str,
               rate: str, keep_zero: bool = True) -> DataFrame:
    """Per group: all rows, rows where ``event`` holds, and their ratio.

    ``keep_zero=False`` drops groups without any event.  Both counts come
    from one aggregate, so the table is scanned once.
    """
    out = (
        df.groupBy(*[as_column(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(rows), F.count_if(event).alias(events))
        .withColumn(rate, F.col(events) / F.col(rows))
    )
    if not keep_zero:
        out = out.where(F.col(events) > 0)
    return out


def percent_distribution(df: DataFrame, within: Sequence[str], by: Sequence[str],
                         count: str = "count", pct: str = "pct", digits: int = 2) -> DataFrame:
    """Rows per ``by`` value and their percentage of the ``within`` group.

    The percentage is ``100 / group total * count`` rounded half away from
    zero.  The window runs over the already-aggregated counts, one row per
    (group, value), never over the input rows.
    """
    counts = df.groupBy(*[as_column(c) for c in list(within) + list(by)]).agg(
        F.count(F.lit(1)).alias(count)
    )
    w = Window.partitionBy(*[as_column(c) for c in within])
    total = F.sum(count).over(w)
    return counts.withColumn(pct, F.round(F.lit(100.0) / total * F.col(count), digits))


def gap_to_peak(df: DataFrame, value: str, gap: str = "delta") -> DataFrame:
    """Add ``peak - value`` for each row of a small per-period table (0 at the peak)."""
    return df.withColumn(gap, F.max(value).over(Window.partitionBy()) - F.col(value))


def period_change(wide: DataFrame, label: str, start: str, end: str, scale: float = 1_000_000,
                  exclude: Sequence[str] = (), min_gain: float = 99_999, k: int = 25) -> DataFrame:
    """The ``k`` biggest decliners and gainers between two columns of a wide table.

    ``change = round((end - start) * scale)``; decliners have change <= 0,
    gainers change > ``min_gain``.  Null labels, null changes and excluded
    labels are dropped.  Each list is a distributed top-k.
    """
    change = F.round((as_column(end) - as_column(start)) * scale).cast("bigint")
    rows = wide.select(as_column(label).alias("label"), change.alias("change")).where(
        F.col("label").isNotNull() & F.col("change").isNotNull()
    )
    if exclude:
        rows = rows.where(~F.col("label").isin(list(exclude)))
    lists = {
        "decliner": [F.col("change").asc(), F.col("label").asc()],
        "gainer": [F.col("change").desc(), F.col("label").asc()],
    }
    filters: dict[str, Column] = {"decliner": F.col("change") <= 0, "gainer": F.col("change") > min_gain}
    parts = [ranked_lists(rows.where(filters[name]), {name: order}, k) for name, order in lists.items()]
    return parts[0].unionByName(parts[1]).select("group", "rank", "label", "change")


def ratio_of_period_stats(df: DataFrame, entity: str, period: str, num: Column, den: Column,
                          names: tuple[str, str, str], min_den: float | None = None) -> DataFrame:
    """Per entity, the unweighted mean over periods of a numerator and a denominator
    statistic, and their ratio in percent.

    ``num`` and ``den`` are aggregate expressions evaluated per (entity,
    period), for example the mean absence and the peak enrollment of a
    school year.  Entities whose mean denominator is not above ``min_den``
    are dropped.  Two grouped aggregates, each combined before its shuffle.
    """
    num_name, den_name, pct_name = names
    per_period = df.groupBy(as_column(entity), as_column(period)).agg(
        num.alias("_num"), den.alias("_den"))
    per_entity = per_period.groupBy(as_column(entity)).agg(
        F.avg("_den").alias(den_name), F.avg("_num").alias(num_name))
    if min_den is not None:
        per_entity = per_entity.where(F.col(den_name) > min_den)
    return per_entity.withColumn(pct_name, F.col(num_name) / F.col(den_name) * 100)
