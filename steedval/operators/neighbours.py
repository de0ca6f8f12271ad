"""The nearest items of every query in two dimensions, found exactly without pairing all queries with all items.

Items lie in cells of a grid, cells in four times as wide cells of the next coarser grid, and so on.  A query goes down
from the coarsest grid.  On each level the bounding boxes and row counts of its cells tell how far its k-th nearest
item can be at most, and cells that are farther are left behind.  Only items of the last cells are compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steedval.session import checkpoint_dir

#: Side of the coarsest cells, and how many finer ones follow each other along it.
WIDEST = 64.0
FINER = 4
#: Cells with fewer items are not split, and the finest level there is.
SMALL = 32
LEVELS = 20
#: Distances are compared after rounding to so many decimals.
DECIMALS = 6


def _cell(axis: str, level: int) -> Column:
    return F.floor(F.col(axis) / (WIDEST / FINER**level)).cast("long")


def _cells(items: DataFrame, groups: Sequence[str], axes: Sequence[str], level: int) -> DataFrame:
    """The cells of a level, with the ones they lie in, their number of items and the ranges these take."""
    own = [_cell(a, level).alias(f"cell_{a}") for a in axes]
    above = [_cell(a, level - 1).alias(f"above_{a}") for a in axes]
    ranges = [f(a).alias(f"{name}_{a}") for a in axes for name, f in (("least", F.min), ("most", F.max))]
    return items.groupBy(*groups, *above, *own).agg(F.count("*").alias("items"), *ranges)


def _within_reach(near: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """The cells of every query that can hold one of its ``k`` nearest items."""
    at = {a: F.col(f"asked.{a}") for a in axes}
    nearest = reduce(add, [F.greatest(F.col(f"least_{a}") - x, x - F.col(f"most_{a}"), F.lit(0.0)) for a, x in at.items()])
    farthest = reduce(add, [F.greatest(x - F.col(f"least_{a}"), F.col(f"most_{a}") - x) for a, x in at.items()])
    query = Window.partitionBy("asked")
    held = near.withColumns({"nearest": nearest, "farthest": farthest})
    held = held.withColumn("so_far", F.sum("items").over(query.orderBy("farthest")))
    reach = F.min(F.when(F.col("so_far") >= k, F.col("farthest"))).over(query)
    margin = 10.0**-DECIMALS  # rounding can make unequal distances equal
    return held.withColumn("reach", reach).filter(F.col("reach").isNull() | (F.col("nearest") <= F.col("reach") + margin))


def nearest_items(queries: DataFrame, items: DataFrame, groups: Sequence[str], axes: Sequence[str], key: str, k: int) -> DataFrame:
    """The ``k`` nearest of ``items`` for every distinct place in ``queries``: ``groups..., axes..., rank, distance`` and the item as ``item``.

    Only items with equal ``groups`` count.  The distance is the sum of the differences along ``axes``; ties go to the
    smaller ``key``.  Places and items with a null in ``groups`` or a null, NaN or infinite number in ``axes`` have no
    neighbours.
    """
    checkpoint_dir(queries.sparkSession)
    usable = reduce(lambda a, b: a & b, [F.col(g).isNotNull() for g in groups] + [F.coalesce(F.abs(F.col(a)) < float("inf"), F.lit(False)) & ~F.isnan(a) for a in axes])
    numbers = {a: F.col(a).cast("double") for a in axes}
    places = [*groups, *axes]
    # Of items in the very same place only the first k can be wanted.
    same_place = F.row_number().over(Window.partitionBy(*places).orderBy(key))
    item = F.struct(*items.columns).alias("item")
    there = items.select(*places, key, item).withColumns(numbers).filter(usable).withColumn("place", same_place)
    there = there.filter(F.col("place") <= k).drop("place", *({key} - set(places))).checkpoint()
    asked = queries.select(*places).withColumns(numbers).filter(usable).distinct()
    level, cells = 0, _cells(there, groups, axes, 0)
    near = asked.select(F.struct(*places).alias("asked"), *groups).join(cells.drop(*(f"above_{a}" for a in axes)), list(groups))
    while (cells.agg(F.max("items")).first()[0] or 0) > SMALL and level < LEVELS:
        level, above = level + 1, near
        cells = _cells(there, groups, axes, level)
        kept = _within_reach(above, axes, k).select("asked", *groups, *(F.col(f"cell_{a}").alias(f"above_{a}") for a in axes))
        near = kept.join(cells, [*groups, *(f"above_{a}" for a in axes)])
    cell = [f"cell_{a}" for a in axes]
    placed = there.select(*groups, *(F.col(a).alias(f"at_{a}") for a in axes), "item", *(_cell(a, level).alias(c) for a, c in zip(axes, cell)))
    pairs = _within_reach(near, axes, k).select("asked", *groups, *cell).join(placed, [*groups, *cell])
    distance = F.round(reduce(add, [F.abs(F.col(f"asked.{a}") - F.col(f"at_{a}")) for a in axes]), DECIMALS)
    rank = F.row_number().over(Window.partitionBy("asked").orderBy("distance", f"item.{key}"))
    return pairs.select("asked", "item", distance.alias("distance")).withColumn("rank", rank).filter(F.col("rank") <= k).select("asked.*", "rank", "distance", "item")
