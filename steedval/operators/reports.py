"""Reports over listings and predictions: counts, domains, price summaries,
binned and smoothed distributions, stage counts, duplicates and error
breakdowns.

Global bounds (minimum and maximum of a feature) are one-row aggregates
read back as literals; everything per group is an aggregate, and ranks use
:func:`steedval.operators.stats.rank_within` so no group sits in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.functions import fields
from steedval.operators import listings, stats
from steedval.operators.lookups import vocab_of
from steedval.operators.models import regression_metrics

NUMERIC_FEATURES = ("age", "inches", "log_price")


def category_counts(dedup: DataFrame, breed: str = "breed_canonical") -> DataFrame:
    """Listings per canonical breed, ranked largest first (ties by name)."""
    counts = dedup.groupBy(F.col(breed).alias("breed")).agg(F.count("*").alias("listings"))
    ranked = stats.rank_within(counts, [], "listings", ascending=False, tiebreak=["breed"], out="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def category_domain(dedup: DataFrame, vocab: DataFrame) -> DataFrame:
    """Values seen per categorical column against the vocabulary, with listing counts."""
    seen = dedup.select(
        "id",
        F.inline(
            F.array(
                F.struct(F.lit("color").alias("column_name"), F.col("color").alias("value")),
                F.struct(F.lit("gender").alias("column_name"), F.col("gender_canonical").alias("value")),
                F.struct(F.lit("breed").alias("column_name"), F.col("breed_canonical").alias("value")),
            )
        ),
    ).filter(F.col("value").isNotNull())
    # one row per id after deduplication, so a row count is the id count
    counts = seen.groupBy("column_name", "value").agg(F.count("*").alias("listings"))
    colors = vocab_of(vocab, "color").select(F.lit("color").alias("column_name"), F.col("term").alias("value"))
    genders = vocab_of(vocab, "gender").select(F.lit("gender").alias("column_name"), F.col("canonical").alias("value"))
    breeds = vocab_of(vocab, "breed").select(F.lit("breed").alias("column_name"), F.col("term").alias("value"))
    listed = colors.unionByName(genders).unionByName(breeds).filter(F.col("value").isNotNull()).distinct()
    listed = listed.withColumn("in_vocab", F.lit(True))
    joined = counts.join(listed, ["column_name", "value"], "full_outer")
    return joined.select(
        "column_name",
        "value",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        F.coalesce("in_vocab", F.lit(False)).alias("in_vocab"),
    )


def price_by_breed(train: DataFrame) -> DataFrame:
    """Count, minimum, exact median, mean and maximum asking price per breed."""
    summary = stats.whole_number_summary(train, ["breed"], "price")
    renamed = {"n": "listings", "min": "min_price", "median": "median_price", "mean": "mean_price", "max": "max_price"}
    return summary.withColumnsRenamed(renamed)


def approx_price_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact counts and sketch quartiles of price per (breed, source)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy(F.col("breed_canonical").alias("breed"), "source").agg(
        F.count("*").alias("listings"), q.alias("__q")
    )
    return agg.select(
        "breed",
        "source",
        "listings",
        *[F.get("__q", i).cast("long").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
    )


def _bounds(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    aggs = [F.min(f).alias(f"min_{f}") for f in features] + [F.max(f).alias(f"max_{f}") for f in features]
    row = df.agg(*aggs).first()
    return {f: (row[f"min_{f}"], row[f"max_{f}"]) for f in features}


def equal_width_bin(value: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Bin 0..bins-1 of [lo, hi]; the maximum falls in the last bin; one bin when lo equals hi."""
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.lit(0)
    raw = F.floor((value - F.lit(lo)) / F.lit(hi - lo) * bins)
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")


def pair_summary(train: DataFrame, bins: int = 10, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Binned counts per gender for each ordered feature pair (equal pairs are histograms)."""
    bounds = _bounds(train, features)
    binned = train.select("gender", *[equal_width_bin(F.col(f), *bounds[f], bins).alias(f"{f}__bin") for f in features])
    pairs = [(x, y) for i, x in enumerate(features) for y in features[i:]]
    cells = binned.select(
        "gender",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(x).alias("x_feature"),
                        F.lit(y).alias("y_feature"),
                        F.col(f"{x}__bin").alias("x_bin"),
                        F.col(f"{y}__bin").alias("y_bin"),
                    )
                    for x, y in pairs
                ]
            )
        ),
    )
    return cells.groupBy("gender", "x_feature", "y_feature", "x_bin", "y_bin").agg(F.count("*").alias("listings"))


def density_by_group(train: DataFrame, points: int = 50, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Gaussian kernel density per gender on a shared grid, Scott-style bandwidth ``s * n^(-1/5)``.

    Equal values are counted once with their multiplicity before the grid
    fan-out, so the work grows with distinct values, not rows.
    """
    bounds = _bounds(train, features)
    long = train.select(
        "gender",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])),
    ).filter(F.col("v").isNotNull())
    group_stats = long.groupBy("gender", "feature").agg(
        F.count("*").alias("n"), F.stddev_samp("v").alias("s")
    )
    values = long.groupBy("gender", "feature", "v").agg(F.count("*").alias("w"))
    grid_struct = []
    for f in features:
        lo, hi = bounds[f]
        if lo is None:
            continue
        step = (hi - lo) / (points - 1) if points > 1 else 0.0
        xs = [lo + i * step for i in range(points)]
        if points > 1:
            xs[-1] = hi
        grid_struct.append(
            F.struct(F.lit(f).alias("feature"), F.array(*[F.lit(float(x)) for x in xs]).alias("xs"))
        )
    grids = train.sparkSession.range(1).select(F.inline(F.array(*grid_struct))) if grid_struct else None
    if grids is None:
        return train.sparkSession.createDataFrame([], "gender string, feature string, point int, x double, density double")
    # group_stats has one row per (gender, feature): genders here are canonical
    # vocabulary values, so it is small; it is joined before the grid fan-out.
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    with_h = values.join(F.broadcast(group_stats), ["gender", "feature"]).withColumn("h", h)
    kernel = with_h.join(F.broadcast(grids), "feature").select(
        "gender", "feature", "v", "w", "n", "h", F.posexplode("xs").alias("point", "x")
    )
    contrib = F.when(
        F.col("h") > 0, F.col("w") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (2 * F.col("h") * F.col("h")))
    )
    summed = kernel.groupBy("gender", "feature", "point", "x", "n", "h").agg(F.sum(contrib).alias("__sum"))
    density = F.when(
        (F.col("n") >= 2) & (F.col("h") > 0),
        F.col("__sum") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))),
    )
    return summed.select("gender", "feature", F.col("point").cast("int").alias("point"), "x", density.alias("density"))


STAGES = ("input", "id", "price", "age", "dedup", "training")


def stage_row_counts(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows surviving each cleaning stage, per source and overall (source null).

    ``kept`` holds the ``source`` of each row chosen by deduplication, and whether it is ``trainable``.  Both tables are
    counted by themselves, so no rows are joined.
    """
    rows = listings.distinct_listings(raw, ["id", "price", "age"])
    id_ok = F.col("id").isNotNull() & (F.col("id") >= 0)
    price_ok = id_ok & F.col("price").isNotNull() & (F.col("price") > 0)
    conds = dict(zip(STAGES, (F.lit(True), id_ok, price_ok, listings.is_valid())))
    counts = rows.groupBy("source").agg(*[F.count_if(c).alias(s) for s, c in conds.items()])
    later = kept.groupBy("source").agg(F.count("*").alias("dedup"), F.count_if("trainable").alias("training"))
    counts = counts.unionByName(later, allowMissingColumns=True)
    per_source = counts.groupBy("source").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in STAGES])
    total = counts.agg(F.lit(None).cast("string").alias("source"), *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in STAGES])
    stacked = F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows")) for s in STAGES]))
    return per_source.unionByName(total).select("source", stacked)


def duplicate_ads_report(raw: DataFrame) -> DataFrame:
    """Ids stored in two or more distinct rows: copies, sources, price span and the kept copy."""
    rows = listings.distinct_listings(raw.filter(F.col("id").isNotNull()), ["id", "price", "age"])
    kept = F.min(F.when(listings.is_valid(), F.struct("source", "row_no")))
    agg = rows.groupBy("id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("source").alias("sources"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        kept.alias("__kept"),
    )
    return agg.filter(F.col("copies") >= 2).select(
        "id",
        "copies",
        "sources",
        "min_price",
        "max_price",
        F.col("__kept.source").alias("kept_source"),
        F.col("__kept.row_no").alias("kept_row_no"),
    )


def breed_baseline(train: DataFrame) -> DataFrame:
    """Errors of predicting each listing by its breed's mean log price (itself included)."""
    means = train.groupBy("breed").agg(F.avg("log_price").alias("log_prediction"))
    preds = train.join(means, "breed")
    return regression_metrics(preds)


def error_by_feature(oof: DataFrame) -> DataFrame:
    """Median relative out-of-fold error per value of every feature, worst first within a feature."""
    rel = F.try_divide(F.abs(F.col("predicted_price") - F.col("price")), F.col("price"))
    base = oof.withColumn("__rel", rel)
    num = [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("string").alias("value_text"), F.col(f).cast("double").alias("value_num")) for f in ("age", "inches")]
    txt = [
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value_text"), F.lit(None).cast("double").alias("value_num"))
        for f in ("gender", "color", "breed", "breed_group")
    ]
    stacked = base.select("__rel", F.inline(F.array(*num, *txt)))
    med = stats.exact_median(stacked, ["feature", "value_text", "value_num"], "__rel", "median_rel_error")
    med = med.withColumnRenamed("n", "rows")
    ranked = stats.rank_within(
        med.filter(F.col("median_rel_error").isNotNull()),
        ["feature"],
        "median_rel_error",
        ascending=False,
        tiebreak=["value_text", "value_num"],
    )
    return ranked.select("feature", "value_text", "value_num", "rows", "median_rel_error", F.col("rank").cast("int").alias("rank"))


def calibration(sets: DataFrame) -> DataFrame:
    """Least-squares line of predicted on actual price per prediction set, with r² and n."""
    y, x = F.col("predicted_price"), F.col("price").cast("double")
    return sets.groupBy("prediction_set").agg(
        F.count("*").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.pow(F.corr(x, y), 2).alias("r2"),
    )


def predicted_vs_actual(oof: DataFrame, low: float = 200.0, high: float = 500_000.0, bins: int = 30) -> DataFrame:
    """Counts of (actual, predicted) price cells on log axes between ``low`` and ``high``."""
    lo, hi = math.log10(low), math.log10(high)
    inside = oof.filter(F.col("price").between(low, high) & F.col("predicted_price").between(low, high))
    return (
        inside.select(
            equal_width_bin(fields.log10_price("price"), lo, hi, bins).alias("actual_bin"),
            equal_width_bin(F.log10("predicted_price"), lo, hi, bins).alias("predicted_bin"),
        )
        .groupBy("actual_bin", "predicted_bin")
        .agg(F.count("*").alias("listings"))
    )


def advice_pages(curves: DataFrame) -> DataFrame:
    """Summary, deal line, horse details and price curves per request.

    ``curves`` holds the priced what-if scenarios: ``request_id, axis, age, gender, inches, breed, color``, the
    request's asking ``price`` and ``predicted_price``.
    """

    def own(column: str) -> Column:
        return F.max(F.when(F.col("axis") == "base", F.col(column))).alias(column)

    def curve(axis: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("axis") == axis, F.struct(F.col(axis).alias("at"), "predicted_price")))).alias(f"{axis}_curve")

    features = ("price", "predicted_price", "age", "gender", "inches", "breed", "color")
    rows = curves.groupBy("request_id").agg(*map(own, features), *map(curve, ("age", "gender", "inches")))
    estimate, price = F.col("predicted_price"), F.col("price")
    good = estimate >= price
    dollars = lambda amount: F.concat(F.lit("$"), F.floor(amount).cast("long").cast("string"))
    gap = dollars(F.abs(estimate - price))
    summary = F.concat(F.lit("Estimated price "), dollars(estimate), F.lit(", "), gap, F.when(good, " more").otherwise(" less"), F.lit(" than asking price"))
    deal = F.concat(
        F.when(good, "Good deal ").otherwise("Bad deal "), gap, F.when(good, " predicted savings").otherwise(" predicted loss"),
        F.lit(" with a "), dollars(price), F.lit(" asking price"),
    )
    asked = price.isNotNull() & ~F.isnan(price.cast("double"))
    details = F.array(
        F.format_string("Age: %.1f years", F.col("age").cast("double")),
        F.concat(F.lit("Breed: "), "breed"),
        F.format_string("Height: %.1f in.", F.col("inches").cast("double")),
        F.concat(F.lit("Gender: "), "gender"),
        F.concat(F.lit("Color: "), "color"),
    )
    return rows.select(
        "request_id",
        "price",
        estimate.alias("estimate"),
        F.when(asked, summary).alias("summary"),
        F.when(asked, deal).alias("deal"),
        details.alias("details"),
        F.col("age_curve.predicted_price").alias("age_curve"),
        F.col("gender_curve.predicted_price").alias("gender_curve"),
        F.col("inches_curve.at").alias("heights"),
        F.col("inches_curve.predicted_price").alias("height_curve"),
    )
