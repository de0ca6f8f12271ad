"""Reports on the market: every time an ad was seen, how long it took to sell, its prices, and what skills and keywords add."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steedval.operators import stats

MICROS_PER_DAY = 86_400_000_000


def observations(stored: DataFrame, fetched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every time an ad was seen, in ``stored`` listing rows or ``fetched`` readable pages: ``ad_id, seen, columns...``.

    ``seen`` puts an ad's observations in order: by time, then stored rows before pages, then by source and row number
    or by page id.
    """

    def place(at: str, from_page: bool, source: Column, number: str) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(from_page).alias("from_page"), source.alias("source"), F.col(number).alias("number")).alias("seen")

    listed = stored.filter("id is not null").select(F.col("id").alias("ad_id"), place("scraped_at", False, F.col("source"), "row_no"), *columns)
    return listed.unionByName(fetched.select("ad_id", place("fetched_at", True, F.lit(""), "page_id"), *columns))


def latest_observations(seen: DataFrame) -> DataFrame:
    """The last of each ad's :func:`observations`, whole.  One aggregate, so an ad seen very often is combined early."""
    columns = [c for c in seen.columns if c != "ad_id"]
    return seen.groupBy("ad_id").agg(F.max(F.struct(*columns)).alias("last")).select("ad_id", "last.*")


def days_on_market(seen: DataFrame) -> DataFrame:
    """Per ad: whole days from its first observation to its first sold one, or to its last one if it never sold.

    ``seen`` holds :func:`observations` with ``sold``; an unknown status counts as unsold.  Returns ``ad_id, day, sold``
    and the other columns of the first observation.  Ads that were sold when first seen are left out.
    """
    others = [c for c in seen.columns if c not in ("ad_id", "seen", "sold")]
    marked = seen.withColumn("sold", F.coalesce("sold", F.lit(False)))
    ads = marked.groupBy("ad_id").agg(
        F.min(F.struct("seen", "sold", *others)).alias("first"),
        F.min(F.when(F.col("sold"), F.col("seen.at"))).alias("sale"),
        F.max("seen.at").alias("last"),
    )
    micros = F.unix_micros(F.coalesce("sale", "last")) - F.unix_micros("first.seen.at")
    day = F.floor(micros / MICROS_PER_DAY).cast("int")
    return ads.filter("not first.sold").select("ad_id", day.alias("day"), F.col("sale").isNotNull().alias("sold"), *(f"first.{c}" for c in others))


def unsold_shares(times: DataFrame, group: str) -> DataFrame:
    """The share of ads still unsold after each day with a sale, per ``group``: ``group, day, at_risk, sales, unsold_share``.

    ``times`` holds ``group, day, sold`` per ad.  Ads that left the market unsold count until their last day (the
    Kaplan-Meier estimate).  Ads are counted per day first, so windows hold one row per day.
    """
    days = times.groupBy(group, "day").agg(F.count("*").alias("ads"), F.count_if("sold").alias("sales"))
    days = days.withColumn("at_risk", F.sum("ads").over(Window.partitionBy(group).orderBy(F.desc("day")))).filter("sales > 0")
    left = F.product(1 - F.col("sales") / F.col("at_risk")).over(Window.partitionBy(group).orderBy("day"))
    return days.select(group, "day", "at_risk", "sales", left.alias("unsold_share"))


def ratio_bounds(ratios: DataFrame, group: str) -> DataFrame:
    """The range that holds at least four in five ``ratio`` values of each group: ``group, n, low_ratio, high_ratio``.

    A tenth of ``n + 1`` values, rounded down, marks both ends, counted from the smallest and the largest value.
    Groups of fewer than nine values have no range.
    """
    sizes = ratios.groupBy(group).agg(F.count("*").alias("n"))
    ranked = stats.rank_within(ratios.select(group, "ratio"), [group], "ratio").join(sizes, group)
    end = F.floor((F.col("n") + 1) / 10)
    return ranked.groupBy(group, "n").agg(
        F.max(F.when(F.col("rank") == end, F.col("ratio"))).alias("low_ratio"),
        F.max(F.when(F.col("rank") == F.col("n") + 1 - end, F.col("ratio"))).alias("high_ratio"),
    )


def price_periods(observations: DataFrame) -> DataFrame:
    """Periods of unchanged price and sale status per ad.

    ``observations`` holds ``ad_id, at, price, sold`` and the tie-breakers ``from_page, source, number``.  An ad is
    seen once per stored batch and page fetch, so its window stays small.  Unknown prices equal each other.
    """
    ordered = Window.partitionBy("ad_id").orderBy("at", "from_page", "source", "number")
    same = F.lag("price").over(ordered).eqNullSafe(F.col("price")) & F.lag("sold").over(ordered).eqNullSafe(F.col("sold"))
    starts = observations.withColumn("new", F.when((F.row_number().over(ordered) > 1) & same, 0).otherwise(1))
    numbered = starts.withColumn("period", (F.sum("new").over(ordered) - 1).cast("int"))
    periods = numbered.groupBy("ad_id", "period").agg(
        F.min("at").alias("valid_from"), F.max("price").alias("price"), F.max("sold").alias("sold"), F.count("*").alias("observations")
    )
    by_period = Window.partitionBy("ad_id").orderBy("period")
    return periods.select(
        "ad_id",
        "period",
        "valid_from",
        F.lead("valid_from").over(by_period).alias("valid_to"),
        "price",
        "sold",
        "observations",
        (F.col("price") - F.lag("price").over(by_period)).alias("price_change"),
    )


def excess_over_breed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``excess``: log price less the mean log price of the same breed."""
    means = rows.groupBy("breed").agg(F.avg("log_price").alias("breed_mean"))
    matched = rows["breed"].eqNullSafe(means["breed"])
    return rows.join(means, matched).drop(means["breed"]).withColumn("excess", F.col("log_price") - F.col("breed_mean")).drop("breed_mean")


def term_premiums(flags: DataFrame, terms: DataFrame) -> DataFrame:
    """Relative price difference between listings with and without each of ``terms (kind, term)``.

    ``flags`` holds ``kind, term, flag, excess`` per listing and term.
    """
    found = flags.groupBy("kind", "term").agg(
        F.sum("flag").alias("found"),
        (F.avg(F.when(F.col("flag") == 1, F.col("excess"))) - F.avg(F.when(F.col("flag") == 0, F.col("excess")))).alias("gap"),
    )
    return terms.join(found, ["kind", "term"], "left").select(
        "kind", "term", F.coalesce("found", F.lit(0)).cast("long").alias("listings"), (F.pow(F.lit(10.0), F.col("gap")) - 1).alias("premium")
    )
