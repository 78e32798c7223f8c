"""What held at a time: the latest earlier change per key, and periods of unchanged state.

All times are microseconds.  A key with very many rows is cut into time slices: windows run
within slices, and what holds at a slice's start is carried in from a second, small
window with one row per slice.  No task then has to sort all rows of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SINCE_EVER, FOR_EVER = -(1 << 62), 1 << 62
ROWS_PER_SLICE = 1_000_000
_PERIODS_PER_SLICE = 64


def _sliced(rows: DataFrame, key: str, time: str, rows_per_slice: int) -> DataFrame:
    """Rows with ``_slice``: 0, or for keys with more rows the part of their time range."""
    inside = F.when(F.abs(F.col(time)) < FOR_EVER, F.col(time))
    hot = (rows.groupBy(key).agg(F.count("*").alias("_n"), F.min(inside).alias("_lo"), F.max(inside).alias("_hi"))
           .where((F.col("_n") > rows_per_slice) & F.col(key).isNotNull()))
    share = (F.col(time) - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + 1)
    place = F.floor(share * F.ceil(F.col("_n") / rows_per_slice))
    return (rows.join(hot, key, "left")
            .withColumn("_slice", F.when(F.col(time) == SINCE_EVER, -1).when(F.col(time) == FOR_EVER, F.col("_n"))
                        .otherwise(place).cast("long"))
            .withColumn("_slice", F.when(F.col("_n").isNull(), 0).otherwise(F.col("_slice"))))


def with_latest(rows: DataFrame, key: str, time: str, order: list[str], value: Column, name: str,
                including_same_time: bool = False, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add the ``value`` that stands highest by ``order`` among a key's earlier rows.

    Rows where ``value`` is null have nothing to give.  With ``including_same_time`` rows of
    the same time count as earlier, the row itself included.  Null keys get null.
    """
    given = F.when(value.isNotNull(), F.struct(*order, value.alias("value")))
    rows = _sliced(rows, key, time, rows_per_slice).withColumn("_given", given)
    slices = rows.where("_n IS NOT NULL").groupBy(key, "_slice").agg(F.max("_given").alias("_top"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "_slice", F.max("_top").over(earlier).alias("_carried"))
    within = Window.partitionBy(key, "_slice").orderBy(time).rangeBetween(
        Window.unboundedPreceding, Window.currentRow if including_same_time else -1)
    found = F.greatest(F.max("_given").over(within), F.col("_carried"))
    return (rows.join(carried, [key, "_slice"], "left")
            .withColumn(name, F.when(F.col(key).isNotNull(), found.getField("value")))
            .drop("_slice", "_given", "_carried", "_n", "_lo", "_hi"))


def state_periods(states: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """(key, state, start, end): the longest periods in which a key's state stays the same.

    ``states`` has one row per change: the key, its ``state`` from ``time`` on (null: absent)
    and the ``version`` that decides between changes of the same time.  ``start`` is
    ``SINCE_EVER`` and ``end`` ``FOR_EVER`` where no change bounds the period.
    """
    whole = F.struct("state")
    settled = (states.groupBy(key, "time").agg(F.max_by(whole, "version").alias("now")))
    # A last row per key closes the period that is still open.
    closed = settled.unionByName(settled.select(key).distinct().select(
        key, F.lit(FOR_EVER).alias("time"), F.lit(None).cast(settled.schema["now"].dataType).alias("now")))
    changed = with_latest(closed, key, "time", ["time"], F.col("now"), "before", rows_per_slice=rows_per_slice).where(
        ~F.col("now").eqNullSafe(F.col("before")))
    ended = with_latest(changed.drop("before"), key, "time", ["time"], F.struct("now", F.col("time").alias("start")),
                        "last", rows_per_slice=rows_per_slice)
    state = F.col("last").getField("now").getField("state")
    return ended.where(state.isNotNull()).select(
        key, state.alias("state"), F.col("last").getField("start").alias("start"), F.col("time").alias("end"))


def overlaps(left: DataFrame, right: DataFrame, key: str, periods_per_slice: int = _PERIODS_PER_SLICE) -> DataFrame:
    """Pairs of periods of the same key that share some time: ``left``'s columns with the shared period.

    Keys with many periods on the right are joined by time slice, so that a period meets
    only those near it.  A pair is returned in the slice in which the shared period starts.
    """
    inside = lambda c: F.when(F.abs(F.col(c)) < FOR_EVER, F.col(c))
    hot = (right.groupBy(key).agg(F.count("*").alias("_n"), F.min(inside("start")).alias("_lo"),
                                  F.max(inside("start")).alias("_hi")).where(F.col("_n") > periods_per_slice))
    parts = F.ceil(F.col("_n") / periods_per_slice)

    def slice_of(time: Column) -> Column:
        place = (time - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + 1) * parts
        bounded = F.floor(F.greatest(F.lit(0.0), F.least(place, parts.cast("double"))))
        return F.when(F.col("_n").isNull(), 0).otherwise(bounded).cast("long")

    def spread(periods: DataFrame) -> DataFrame:
        return periods.join(hot, key, "left").withColumn(
            "_slice", F.explode(F.sequence(slice_of(F.col("start")), slice_of(F.col("end") - 1)))
        ).withColumn("_first", slice_of(F.col("start"))).drop("_n", "_lo", "_hi")

    other = spread(right).select(key, "_slice", F.col("start").alias("_start"), F.col("end").alias("_end"),
                                 F.col("_first").alias("_other_first"))
    return (spread(left).join(other, [key, "_slice"])
            .where((F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end"))
                   & (F.col("_slice") == F.greatest("_first", "_other_first")))
            .withColumn("start", F.greatest("start", "_start")).withColumn("end", F.least("end", "_end"))
            .select(*left.columns))
