"""Gradient-boosted regression trees whose number of Spark jobs does not follow the number of trees.

Each feature is cut into at most 256 bins.  Rows with equal bins count as one, with their number and summed label: for
squared errors that gives the same trees.  Trees of two levels need no more than joint counts of the rows' bins, whose
size and time do not follow the number of rows (:class:`JointCounts`).  For deeper trees, what is left is boosted inside one
task while it is small, and otherwise by tasks that each keep a part of the rows and sum them up by node, feature and bin,
so that only these sums reach the driver.  The result is a :class:`GBTRegressionModel` of Spark, which scores, saves and
loads as if Spark had fitted it.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import combinations
from operator import and_

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.session import checkpoint_dir, new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers need no installed package

# PySpark lists a loaded model's parameters by reading all its attributes but properties.  A cached property counts as an
# attribute, so ``trees`` would make thousands of calls to wrap every tree in Python, though scoring needs none of them.
for _ensemble in (GBTRegressionModel, RandomForestRegressionModel):
    if isinstance(vars(_ensemble)["trees"], cached_property):
        _ensemble.trees = property(vars(_ensemble)["trees"].func)

BINS = 256
#: Different rows that one task boosts at most, in about 150 MB: up to here that takes less time than the jobs of many tasks.
ROWS_PER_TASK = 2_000_000
#: Different rows up to which every feature and node is summed up by itself.  Beyond, features are summed up in groups and
#: of two sibling nodes only the smaller one; the other has the rest of their parent's sums.
FEW_ROWS = 50_000
#: Features that joint counts are kept of, and how many counts one task keeps at most: about 1 GB.
JOINT_FEATURES, JOINT_COUNTS = range(4, 9), 2**28
#: Splits up to which all of a tree are looked at for every row, and the rows for which this is done at a time, since new
#: memory for all of them would take longer than the sums.
FEW_SPLITS, ROWS_AT_ONCE = 7, 2**13
#: Rows that one task groups, about.
ROWS_PER_GROUPING = 250_000
#: Trees after which the tasks store what is left to explain, and after which they do so in the checkpoint folder.
STORE_EVERY, CHECKPOINT_EVERY = 10, 250


@dataclass
class Tree:
    """A tree whose node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``; leaves have feature -1."""

    weight: float  # what its values count in the sum of all trees
    scale: float  # of the residuals that it was fitted on
    feature: np.ndarray
    last: np.ndarray  # the last bin that goes left
    rows: np.ndarray
    total: np.ndarray
    gain: np.ndarray

    @classmethod
    def seed(cls, weight: float, scale: float, depth: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return cls(weight, scale, np.full(size, -1), np.zeros(size, int), *np.zeros((3, size)))

    def values(self) -> np.ndarray:
        return np.divide(self.total, self.rows, out=np.zeros(len(self.rows)), where=self.rows > 0)

    def way_to(self, node: int) -> tuple:
        """The splits that lead to a node."""
        above = (node - 1) // 2
        return () if node == 0 else (*self.way_to(above), (int(self.feature[above]), int(self.last[above]), node % 2))

    def boxes(self) -> dict[tuple, float]:
        """The tree as a sum: a row gets the values of all boxes that hold it.  A box is the last bin of some features."""
        values = self.values()

        def below(node: int) -> dict[tuple, float]:
            if self.feature[node] < 0:
                return {(): float(values[node])}
            f, last = int(self.feature[node]), int(self.last[node])
            left, right = below(2 * node + 1), below(2 * node + 2)
            found = dict(right)
            for side, sign in ((left, 1), (right, -1)):  # what is on the left has the left values instead
                for box, value in side.items():
                    inside = dict(box)
                    inside[f] = min(last, inside.get(f, last))
                    key = tuple(sorted(inside.items()))
                    found[key] = found.get(key, 0.0) + sign * value
            return found

        return below(0)

    def split(self, node: int, sums: np.ndarray, least: int, alike: float = 0.0) -> bool:
        """Split a node where that explains most; ``sums`` holds its rows and residuals by feature and bin.

        Of splits that explain the same but for a share of ``alike``, the first is taken.
        """
        rows, total = sums
        if node == 0:
            self.rows[0], self.total[0] = rows[0].sum(), self.scale * total[0].sum()
        n, s = self.rows[node], self.total[node]
        if n < 2 * least:
            return False
        left_n, left_s = rows.cumsum(1), self.scale * total.cumsum(1)
        right_n, right_s = n - left_n, s - left_s
        fits = (left_n >= least) & (right_n >= least)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(fits, left_s**2 / left_n + right_s**2 / right_n - s**2 / n, -np.inf)
        if not (most := gain.max()) > 0:
            return False
        f, b = np.unravel_index((gain >= most * (1 - alike)).argmax(), gain.shape)
        self.feature[node], self.last[node], self.gain[node] = f, b, gain[f, b] / n
        self.rows[2 * node + 1 : 2 * node + 3] = left_n[f, b], right_n[f, b]
        self.total[2 * node + 1 : 2 * node + 3] = left_s[f, b], right_s[f, b]
        return True


def bundled(widths: Sequence[int], most: int) -> list[list[int]]:
    """Features in groups whose bins have at most ``most`` combinations, so that one pass over the rows sums up a group."""
    groups, sizes = [], []
    for f in sorted(range(len(widths)), key=lambda f: -widths[f]):
        at = next((k for k, size in enumerate(sizes) if size * widths[f] <= most), len(groups))
        if at == len(groups):
            groups.append([])
            sizes.append(1)
        groups[at].append(f)
        sizes[at] *= widths[f]
    return groups


def by_feature(sums: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Sums over the combinations of some features' bins, as sums over the bins of each."""
    if len(widths) == 1:
        return [sums]
    half = len(widths) // 2
    table = sums.reshape(math.prod(widths[:half]), -1)
    return by_feature(table.sum(1), widths[:half]) + by_feature(table.sum(0), widths[half:])


@dataclass
class Rows:
    """Rows of one task: their bins by feature, how many each stands for, and the sum of what is left to explain."""

    part: int
    widths: list[int]  # bins of each feature
    groups: list[list[int]]
    bins: np.ndarray
    codes: np.ndarray  # the combination of bins by group of features
    rows: np.ndarray
    left: np.ndarray
    reached: dict[int, np.ndarray] = field(default_factory=dict, init=False)  # rows by node of the tree that is grown
    drawn: tuple[np.ndarray, np.ndarray] | None = field(default=None, init=False)  # ``rows`` and ``left`` of its sample
    counts: dict[tuple, np.ndarray] = field(default_factory=dict, init=False)  # rows by feature and bin, by way to a node
    wide: np.ndarray | None = field(default=None, init=False)  # ``codes`` as numpy counts them

    @classmethod
    def of(cls, bins: np.ndarray, rows: np.ndarray, left: np.ndarray, widths: list[int], groups: list[list[int]], part: int = 0) -> Rows:
        codes = np.zeros((len(groups), len(rows)), np.uint16)
        for code, group in zip(codes, groups):
            for f in group:
                code *= np.uint16(widths[f] % 2**16)
                code += bins[f]
        return cls(part, widths, groups, bins, codes, rows, left.copy())  # what is left changes with every tree

    def at(self, tree: Tree, node: int) -> np.ndarray | slice:
        """Which rows reach a node."""
        if node == 0:
            return slice(None)
        if node not in self.reached:
            above = (node - 1) // 2
            bins, last = self.bins[tree.feature[above]], tree.last[above]
            if above == 0:
                self.reached[node] = np.flatnonzero(bins > last if node == 2 else bins <= last)
            else:
                among = self.at(tree, above)
                right = bins[among] > last
                self.reached[2 * above + 1], self.reached[2 * above + 2] = among[~right], among[right]
        return self.reached[node]

    def add(self, tree: Tree) -> None:
        values, nodes = tree.weight * tree.values(), [0]
        for node in nodes:
            if tree.feature[node] >= 0:
                nodes += [2 * node + 1, 2 * node + 2]
        splits = [node for node in nodes if tree.feature[node] >= 0]
        if len(splits) <= FEW_SPLITS:
            # One bit a split tells on which side a row is, and all bits together the leaf that it reaches.
            by_sides = np.empty(2 ** len(splits))
            for sides in range(len(by_sides)):
                node = 0
                while tree.feature[node] >= 0:
                    node = 2 * node + 1 + (sides >> splits.index(node) & 1)
                by_sides[sides] = values[node]
            for start in range(0, len(self.rows), ROWS_AT_ONCE):
                some = slice(start, start + ROWS_AT_ONCE)
                sides = np.zeros(len(self.rows[some]), np.uint8)
                for bit, node in enumerate(splits):
                    sides |= (self.bins[tree.feature[node]][some] > np.uint8(tree.last[node])).view(np.uint8) << np.uint8(bit)
                self.left[some] -= self.rows[some] * by_sides[sides]
        else:
            fitted = np.empty(len(self.rows))
            for node in nodes:
                if tree.feature[node] < 0:
                    fitted[self.at(tree, node)] = values[node]
            self.left -= self.rows * fitted
        self.reached, self.drawn = {}, None

    def _summed(self, what: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
        """``what`` of the rows ``at``, by feature and bin."""
        if self.wide is None:
            self.wide = self.codes.astype(np.intp)
        found, what = np.zeros((len(self.widths), BINS)), what[at]
        for code, group in zip(self.wide, self.groups):
            widths = [self.widths[f] for f in group]
            for f, by_bin in zip(group, by_feature(np.bincount(code[at], what, math.prod(widths)), widths)):
                found[f, : len(by_bin)] = by_bin
        return found

    def sums(self, tree: Tree, nodes: Sequence[int], share: float, draw: Sequence[int]) -> np.ndarray:
        """Rows and residuals by (node, these two, feature, bin), of a random share of the rows."""
        if self.drawn is None:
            self.drawn = self.rows, self.left
            if share < 1:
                rows = np.random.default_rng([*draw, self.part]).binomial(self.rows.astype(int), share).astype(float)
                self.drawn = rows, self.left * rows / self.rows
        found = np.zeros((len(nodes), 2, len(self.widths), BINS))
        for node, into in zip(nodes, found):
            at, (rows, left) = self.at(tree, node), self.drawn
            if share < 1:
                into[0] = self._summed(rows, at)
            else:  # many trees split alike, and the number of rows stays the same
                way = tree.way_to(node)
                if way not in self.counts:
                    self.counts[way] = self._summed(rows, at)
                into[0] = self.counts[way]
            into[1] = self._summed(left, at)
        return found


def joint_counts(widths: Sequence[int]) -> int:
    """How many counts :class:`JointCounts` keeps."""
    return sum(math.prod(some) for some in combinations(widths, 4))


class JointCounts:
    """Any number of rows, used like :class:`Rows` for trees of at most two levels.

    Such a tree is a sum of boxes of at most two features, and its splits are found from what is left to explain by the
    bins of two features.  How much a box explains there follows from the number of rows by the bins of four features.
    All tables are cumulative: an entry stands for the rows whose bins are no higher than its own.
    """

    def __init__(self, blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], widths: list[int], number: int):
        """``blocks`` hold bins by feature, rows and summed labels; ``number`` is that of all rows."""

        def tables(features: int, kind: type) -> dict[tuple, np.ndarray]:
            return {of: np.zeros([widths[f] for f in of], kind) for of in combinations(range(len(widths)), features)}

        self.widths, self.counts, self.left = widths, tables(4, np.min_scalar_type(number)), tables(2, float)
        for bins, rows, total in blocks:
            for found, what in ((self.counts, rows), (self.left, total)):
                for of, table in found.items():
                    at = np.ravel_multi_index([bins[f].astype(np.intp) for f in of], table.shape)
                    np.add.at(table.reshape(-1), at, what.astype(table.dtype))
        for table in (*self.counts.values(), *self.left.values()):
            for axis in range(table.ndim):
                np.cumsum(table, axis, table.dtype, table)
        self.smallest = sorted(self.counts, key=lambda of: self.counts[of].size)
        self.rows = {pair: self._within({}, pair).astype(float) for pair in self.left}

    def _within(self, box: dict[int, int], pair: tuple[int, int]) -> np.ndarray:
        """The rows in a box, by the bins of two features."""
        of = next(of for of in self.smallest if {*box, *pair} <= {*of})
        found = self.counts[of][tuple(slice(None) if f in pair else box.get(f, -1) for f in of)]
        for axis, f in enumerate(pair):
            if f in box:
                found = found.take(np.minimum(np.arange(self.widths[f]), box[f]), axis)
        return found

    def add(self, tree: Tree) -> None:
        for box, value in tree.boxes().items():
            for pair, left in self.left.items():
                left -= tree.weight * value * self._within(dict(box), pair)

    def _up_to(self, tables: dict[tuple, np.ndarray], feature: int, other: int, last: int) -> np.ndarray:
        """``tables`` by the bins of a feature, for the rows up to the bin ``last`` of another or the same one."""
        if feature == other:
            return self._up_to(tables, feature, int(feature == 0), -1)[np.minimum(np.arange(self.widths[feature]), last)]
        return tables[other, feature][last] if other < feature else tables[feature, other][:, last]

    def sums(self, tree: Tree, nodes: Sequence[int], share: float, draw: Sequence[int]) -> np.ndarray:
        """As of :class:`Rows`, but always of all rows."""
        found = np.zeros((len(nodes), 2, len(self.widths), BINS))
        for node, into in zip(nodes, found):
            for by_feature, tables in zip(into, (self.rows, self.left)):
                for f, width in enumerate(self.widths):
                    reached = self._up_to(tables, f, int(f == 0), -1)
                    for other, last, left in tree.way_to(node):
                        inside = self._up_to(tables, f, other, last)
                        reached = inside if left else reached - inside
                    by_feature[f, :width] = np.diff(reached, prepend=0)
            into[1][into[0] == 0] = 0
        return found


class SpreadRows:
    """:class:`Rows` of many tasks, used like those of one."""

    def __init__(self, parts: RDD):
        self.parts, self.trees, self.added = parts.persist(StorageLevel.MEMORY_AND_DISK), [], 0
        self.before: RDD | None = None

    @staticmethod
    def _after(part: Rows, trees: list[Tree]) -> Rows:
        part = replace(part, left=part.left.copy())
        for tree in trees:
            part.add(tree)
        return part

    def add(self, tree: Tree) -> None:
        self.trees, self.added = [*self.trees, tree], self.added + 1
        if len(self.trees) == STORE_EVERY:
            trees, after = self.trees, self._after
            self.before, self.trees = self.parts, []
            self.parts = self.before.map(lambda part: after(part, trees)).persist(StorageLevel.MEMORY_AND_DISK)
            if self.added % CHECKPOINT_EVERY == 0:
                self.parts.checkpoint()

    def sums(self, tree: Tree, nodes: Sequence[int], share: float, draw: Sequence[int]) -> np.ndarray:
        trees, after = self.trees, self._after
        found = self.parts.map(lambda part: after(part, trees).sums(tree, nodes, share, draw)).reduce(np.add)
        if self.before is not None:  # what follows it is stored now
            self.before.unpersist()
            self.before = None
        return found

    def close(self) -> None:
        for parts in (self.parts, self.before):
            if parts is not None:
                parts.unpersist()


def boost(
    rows: Rows | SpreadRows, trees: int, depth: int, least: int, step: float, share: float, seed: int, few: bool = False
) -> Iterator[Tree]:
    """The trees one after another, each fitted on what those before it leave.

    As in Spark's own boosting, the first tree counts whole, and the others are fitted on twice the residuals.  ``few``
    tells that there are at most :data:`FEW_ROWS`.
    """
    alike = 0.0 if few else 1e-9  # features with equal values have sums that are rounded differently in groups
    for number in range(trees):
        tree = Tree.seed(step if number else 1.0, 2.0 if number else 1.0, depth)
        sums = {0: rows.sums(tree, [0], share, (seed, number))[0]}
        for level in range(depth):
            split = [node for node, of in sums.items() if tree.split(node, of, least, alike)]
            # children that are too small to be split need no sums
            pairs = [sorted((2 * i + 1, 2 * i + 2), key=lambda j: tree.rows[j]) for i in split]
            pairs = [(small, large) for small, large in pairs if tree.rows[large] >= 2 * least]
            if level == depth - 1 or not pairs:
                break
            wanted = sorted(i for pair in pairs for i in pair) if few else [small for small, _ in pairs]
            above, sums = sums, dict(zip(wanted, rows.sums(tree, wanted, share, (seed, number))))
            for small, large in pairs if not few else ():
                rest = above[(small - 1) // 2] - sums[small]
                rest[1][rest[0] == 0] = 0
                sums[large] = rest
        rows.add(tree)
        yield tree


def thresholds(values: np.ndarray) -> np.ndarray:
    """Up to 255 bounds between the distinct values of a feature, with about as many rows between any two."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) < BINS:
        return between
    stride, passed, bounds = counts.sum() / BINS, counts.cumsum(), []
    for before, now, bound in zip(passed[:-1], passed[1:], between):
        aim = stride * (len(bounds) + 1)
        if abs(before - aim) < abs(now - aim):
            bounds.append(bound)
    return np.array(bounds[: BINS - 1])


def _binned(data: DataFrame, features: Sequence[str], bounds: list[np.ndarray]) -> DataFrame:
    @F.pandas_udf("binary")
    def bins(row: pd.DataFrame) -> pd.Series:
        found = np.stack([np.searchsorted(b, row[c].to_numpy(float)) for c, b in zip(row, bounds)], axis=1).astype(np.uint8)
        return pd.Series([r.tobytes() for r in found])

    return data.select(bins(F.struct(*features)).alias("bins"), "label")


def _block(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins by feature, rows and summed labels of a batch."""
    bins = np.frombuffer(b"".join(batch["bins"]), np.uint8).reshape(len(batch), -1).T
    return np.ascontiguousarray(bins), batch["rows"].to_numpy(), batch["total"].to_numpy(float)


def _rows_of(batches: Iterator[pd.DataFrame], widths: list[int], groups: list[list[int]]) -> Rows | None:
    kept = [(b"".join(b["bins"]), b["rows"].to_numpy(float), b["total"].to_numpy(float)) for b in batches if len(b)]
    if not kept:
        return None
    bins, rows, total = b"".join(k[0] for k in kept), *(np.concatenate([k[i] for k in kept]) for i in (1, 2))
    return Rows.of(np.ascontiguousarray(np.frombuffer(bins, np.uint8).reshape(len(rows), -1).T), rows, total, widths, groups)


def fit_boosted(data: DataFrame, features: Sequence[str], label: str, estimator: GBTRegressor) -> GBTRegressionModel:
    """Fit ``estimator``'s trees on the numeric columns ``features``; cache ``data``, which is read three times."""
    spark, get = data.sparkSession, estimator.getOrDefault
    checkpoint_dir(spark)
    data = data.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("label"))
    # Bounds come from as many rows as Spark's own trees take for them.
    finite = reduce(and_, (F.coalesce(F.abs(F.col(c)) < math.inf, F.lit(False)) for c in data.columns))
    number, unusable = data.agg(F.count("*"), F.count_if(~finite)).first()
    if unusable:
        raise ValueError(f"{unusable} training rows have features or labels that are no finite numbers")
    share = BINS * BINS / max(1, number)
    shown = (data if share >= 1 else data.sample(fraction=share, seed=get("seed"))).select(*features).toPandas()
    bounds = [thresholds(shown[c].to_numpy(float)) for c in features]
    options = (get("maxIter"), get("maxDepth"), get("minInstancesPerNode"), get("stepSize"), get("subsamplingRate"), get("seed"))
    # Rows of a sample are drawn one by one, so only those with equal labels too can be counted as one.
    same = ["bins"] if get("subsamplingRate") == 1 else ["bins", "label"]
    groups = _binned(data, features, bounds).groupBy(*same).agg(F.count("*").alias("rows"), F.sum("label").alias("total"))
    # A stored table keeps the partitions of its shuffle, which can be many more than few rows need.
    groups = groups.coalesce(math.ceil(number / ROWS_PER_GROUPING) or 1).persist()
    try:
        size = groups.count()
        widths = [len(b) + 1 for b in bounds]
        few = size <= FEW_ROWS
        together = bundled(widths, 0 if few else min(2**16, size // 4))
        whole = get("maxDepth") <= 2 and get("subsamplingRate") == 1
        if whole and not few and len(widths) in JOINT_FEATURES and joint_counts(widths) <= JOINT_COUNTS:

            def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    if len(batch):
                        yield pd.DataFrame({"block": [cloudpickle.dumps(_block(batch))]})

            def trees_of_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                blocks = (cloudpickle.loads(bytes(block)) for batch in batches for block in batch["block"])
                yield pd.DataFrame({"tree": [cloudpickle.dumps(t) for t in boost(JointCounts(blocks, widths, number), *options)]})

            blocks = groups.select("bins", "rows", "total").mapInPandas(packed, "block binary").repartition(1)
            trees = [cloudpickle.loads(bytes(r["tree"])) for r in blocks.mapInPandas(trees_of_counts, "tree binary").collect()]
        elif size <= ROWS_PER_TASK:

            def trees_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                rows = _rows_of(batches, widths, together)
                if rows is not None:
                    yield pd.DataFrame({"tree": [cloudpickle.dumps(t) for t in boost(rows, *options, few)]})

            one = groups.coalesce(1).sortWithinPartitions(*same).select("bins", "rows", "total")
            trees = [cloudpickle.loads(bytes(r["tree"])) for r in one.mapInPandas(trees_of, "tree binary").collect()]
        else:

            def part_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                rows = _rows_of(batches, widths, together)
                if rows is not None:
                    yield pd.DataFrame({"part": [cloudpickle.dumps(rows)]})

            tasks = max(math.ceil(size / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
            parts = groups.select("bins", "rows", "total").repartition(tasks).mapInPandas(part_of, "part binary")
            numbered = parts.rdd.zipWithIndex().map(lambda p: replace(cloudpickle.loads(bytes(p[0]["part"])), part=p[1]))
            spread = SpreadRows(numbered)
            try:
                trees = list(boost(spread, *options, few))
            finally:
                spread.close()
    finally:
        groups.unpersist()
    if not trees:
        raise ValueError("no rows to fit trees on")
    return _as_model(spark, trees, bounds, estimator)


NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,"
    " leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def _as_model(spark, trees: list[Tree], bounds: list[np.ndarray], estimator: GBTRegressor) -> GBTRegressionModel:
    """The trees as Spark's model, by way of the files in which Spark keeps one."""
    nodes = []
    for number, tree in enumerate(trees):
        values, ids = tree.values(), {}

        def visit(i: int) -> None:
            ids[i] = len(ids)
            if tree.feature[i] >= 0:
                visit(2 * i + 1)
                visit(2 * i + 2)

        visit(0)
        for i, place in ids.items():
            f, rows, total = int(tree.feature[i]), float(tree.rows[i]), float(tree.total[i])
            children, split = (-1, -1), (-1, [], -1)
            if f >= 0:
                children, split = (ids[2 * i + 1], ids[2 * i + 2]), (f, [float(bounds[f][tree.last[i]])], -1)
            gain = float(tree.gain[i]) if f >= 0 else -1.0
            nodes.append((number, (place, float(values[i]), 0.0, [rows, total, 0.0], int(rows), gain, *children, split)))

    def about(kind: str, uid: str, params: dict, **more: int) -> str:
        name = f"org.apache.spark.ml.regression.{kind}"
        return json.dumps({"class": name, "timestamp": 0, "sparkVersion": spark.version, "uid": uid, "paramMap": params, "defaultParamMap": {}, **more})

    path = f"{new_run_dir(spark, 'trees')}/model"
    params = {p.name: v for p, v in estimator.extractParamMap().items()}
    whole = about("GBTRegressionModel", estimator.uid, params, numFeatures=len(bounds), numTrees=len(trees))
    each = [(i, about("DecisionTreeRegressionModel", f"{estimator.uid}_{i}", {}), t.weight) for i, t in enumerate(trees)]
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)


PARTS = re.compile(r"Tree \d+ \(weight (\S+)\)|If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def predictions(model: GBTRegressionModel | RandomForestRegressionModel, features: Sequence[str]) -> Column | None:
    """What ``model`` predicts from the numeric columns ``features``, or ``None`` if its trees have more than two levels.

    Trees of two levels add up to one table for every two features that they combine, so a row takes a few look-ups,
    however many trees there are.
    """
    if model.getMaxDepth() > 2:
        return None
    parts = PARTS.findall(model.toDebugString)
    bounds = [np.unique([float(bound) for _, f, bound, _ in parts if f == str(i)]) for i in range(len(features))]
    tables: dict[tuple, np.ndarray] = {}
    shares = model.getNumTrees if isinstance(model, RandomForestRegressionModel) else 1
    following = iter(parts)

    def read(tree: Tree, node: int) -> None:
        _, f, bound, value = next(following)
        if f:
            tree.feature[node], tree.last[node] = int(f), np.searchsorted(bounds[int(f)], float(bound))
            read(tree, 2 * node + 1)
            read(tree, 2 * node + 2)
        else:
            tree.rows[node], tree.total[node] = 1, float(value)

    for weight, *_ in following:
        tree = Tree.seed(float(weight) / shares, 1.0, 2)
        read(tree, 0)
        for box, value in tree.boxes().items():
            of = tuple(f for f, _ in box)
            table = tables.setdefault(of, np.zeros([len(bounds[f]) + 1 for f in of]))
            table[tuple(slice(last + 1) for _, last in box)] += tree.weight * value

    @F.pandas_udf("double")
    def looked_up(row: pd.DataFrame) -> pd.Series:
        bins = [np.searchsorted(b, row[c].to_numpy(float)) for c, b in zip(row, bounds)]  # NaN is above all bounds
        return pd.Series(sum((table[tuple(bins[f] for f in of)] for of, table in tables.items()), np.zeros(len(row))))

    return looked_up(F.struct(*[F.col(c).cast("double").alias(c) for c in features]))
