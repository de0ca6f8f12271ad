"""Exact percentiles and ranks that never hold a whole group in one task.

For percentiles, values are counted per fixed range (about a thousandth of a value wide), which combines before the
shuffle.  Running sums over those counts tell which range holds a wanted rank; only the rows of that range are ordered
together.  For ranks, rows are sorted in ranges cut at points drawn from the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steedval.session import checkpoint_dir

#: Ranges per factor of e; values below a thousandth share ranges a millionth wide.
RANGES = 1000


def value_range(value: Column) -> Column:
    """The number of the fixed range a number lies in; larger numbers never get a smaller range."""
    value = value.cast("double")
    return (F.signum(value) * F.floor(F.log1p(F.abs(value) * 1000) * RANGES)).cast("long")


def _before(window, column: str) -> Column:
    """The sum of ``column`` over all earlier rows of ``window``, zero for its first."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """One row per group with values: ``groups..., n, <name per q>``; one row in all when there are no ``groups``.

    Percentiles interpolate linearly between order statistics, so the median of an even count is the mean of the two
    middle values.  Null and NaN values are ignored.
    """
    groups = list(groups)
    names = list(names) if names is not None else [f"p{i}" for i in range(len(qs))]
    # One struct key stands for the group columns: struct equality matches null fields.
    key = F.struct(F.lit(0).alias("all"), *groups).alias("__g")
    data = df.select(key, F.col(value).cast("double").alias("__v")).filter("__v is not null and not isnan(__v)")
    data = data.withColumn("__range", value_range(F.col("__v")))
    group = Window.partitionBy("__g")
    sizes = data.groupBy("__g", "__range").count().withColumns(
        {"n": F.sum("count").over(group), "__below": _before(group.orderBy("__range"), "count")}
    )
    ranks = [(F.col("n") - 1) * F.lit(float(q)) for q in qs]
    holds = [(F.col("__below") <= F.ceil(r)) & (F.floor(r) < F.col("__below") + F.col("count")) for r in ranks]
    wanted = sizes.filter(reduce(or_, holds)).select("__g", "__range", "n", "__below")
    inside = data.join(wanted, ["__g", "__range"]).groupBy("__g", "__range", "__v", "n", "__below").count()
    first = F.col("__below") + _before(Window.partitionBy("__g", "__range").orderBy("__v"), "count")
    placed = inside.select("__g", "__v", "n", first.alias("__first"), (first + F.col("count")).alias("__end"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__first") <= rank) & (rank < F.col("__end")), F.col("__v")))

    ends = [x for i, r in enumerate(ranks) for x in (at(F.floor(r)).alias(f"__lo{i}"), at(F.ceil(r)).alias(f"__hi{i}"))]
    by = [F.col("__g")] if groups else []
    found = placed.groupBy(*by).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *ends)
    share = [r - F.floor(r) for r in ranks]
    out = [(F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * s).alias(names[i]) for i, s in enumerate(share)]
    return found.select(*[F.col(f"__g.{g}").alias(g) for g in groups], "n", *out)


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    return exact_percentiles(df, groups, value, [0.5], [name])


def whole_number_summary(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups..., n, min, median, mean, max`` of a whole-number column, such as prices in dollars.

    Rows are counted per value first, so each group is ordered by its distinct values only.  Nulls are ignored.
    """
    groups = list(groups)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("__v")).agg(F.count("*").alias("__c"))
    group = Window.partitionBy(*groups)
    placed = counts.withColumns({"__n": F.sum("__c").over(group), "__first": _before(group.orderBy("__v"), "__c")})

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__first") <= rank) & (rank < F.col("__first") + F.col("__c")), F.col("__v")))

    middle = (F.col("__n") - 1) / 2
    return placed.groupBy(*groups).agg(
        F.sum("__c").alias("n"),
        F.min("__v").alias("min"),
        ((at(F.floor(middle)) + at(F.ceil(middle))) / 2).alias("median"),
        (F.sum(F.col("__v").cast("double") * F.col("__c")) / F.sum("__c")).alias("mean"),
        F.max("__v").alias("max"),
    )


def percentile_expected(values: Sequence[float], q: float) -> float:
    """Plain-Python percentile for checks: linear interpolation between order statistics."""
    xs = sorted(values)
    h = (len(xs) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (xs[hi] - xs[lo]) * (h - lo)


def rank_within(
    df: DataFrame, groups: Sequence[str], by: str, ascending: bool = True, tiebreak: Sequence[str] = (), out: str = "rank"
) -> DataFrame:
    """Adds ``out`` = row_number() within ``groups`` ordered by ``by`` then ``tiebreak``, from 1, as a long.

    Spark cuts the rows into ranges of about equal size, at points that it draws from the rows themselves, and sorts
    each.  So numbers that lie close together and texts are spread over all tasks too, whatever group they belong to.
    A row's place in its range, less the group's first place there, plus the group's rows in earlier ranges, is its
    rank.  The sorted rows are stored once, since a second reading could cut them elsewhere.
    """
    checkpoint_dir(df.sparkSession)
    order = [*(F.col(g) for g in groups), F.col(by).asc() if ascending else F.col(by).desc(), *(F.col(t) for t in tiebreak)]
    data = df.withColumn("__g", F.struct(F.lit(0).alias("all"), *groups))
    placed = data.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    placed = placed.withColumn("__range", F.shiftright("__place", 33)).checkpoint()
    ranges = placed.groupBy("__g", "__range").agg(F.min("__place").alias("first"), F.count("*").alias("rows"))
    shift = _before(Window.partitionBy("__g").orderBy("__range"), "rows") - F.col("first") + 1
    ranked = placed.join(ranges.select("__g", "__range", shift.alias("__shift")), ["__g", "__range"])
    return ranked.withColumn(out, F.col("__place") + F.col("__shift")).drop("__g", "__place", "__range", "__shift")
