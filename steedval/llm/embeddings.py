"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a bound, found cell by cell.

Spherical k-means assigns every vector to a cell.  A vector that could have partners across a cell's border, by the
distance to the border, also visits the cell behind it, so no pair is missed.  Blocks of a cell's members and visitors
are compared by matrix products in double precision.  Equal vectors are compared once and counted with their copies.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steedval.llm import components
from steedval.llm.components import spanning_links
from steedval.operators.components import linked_components
from steedval.session import checkpoint_dir

for _module in (sys.modules[__name__], components):  # Python workers need no installed package
    cloudpickle.register_pickle_by_value(_module)

#: Vectors per cell to aim at, the most cells, and the most vectors that k-means is fitted on.
CELL = 8192
MOST_CELLS = 4096
SAMPLE = 20_000
ROUNDS = 10
#: Vectors in a block; two blocks are compared at once.
BLOCK = 1024
#: Blocks of a cell's members that one task compares with all blocks of the cell.
BLOCKS = 16
#: Cosines between vectors and centres held at once, to bound memory.
COSINES = 1 << 22


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and very small numbers."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def slices(rows: np.ndarray, centres: int) -> list[np.ndarray]:
    """``rows`` in parts that are small enough to be compared with so many centres."""
    step = max(1, COSINES // centres)
    return [rows[at : at + step] for at in range(0, len(rows), step)]


def fit_cells(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centres of spherical k-means, fitted to ``sample``; starts from evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, min(cells, len(sample))).astype(int)]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in slices(sample, len(centres))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, home)`` for the home cell of every row and each cell it visits.

    Partners lie within a chord of ``sqrt(2 - 2 * cosine)``, so a row whose distance to the plane between two centres
    exceeds it has none behind that plane.  Of two cells only one side visits the other; turns are shared evenly.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-6
    cells, half, found, done = np.arange(len(centres)), len(centres) / 2, [], 0
    for part in slices(rows, len(centres)):
        near, every = part @ centres.T, np.arange(len(part))
        home = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
        close = near[every, home][:, None] - near <= reach * apart + 1e-6
        turn = (home[:, None] - cells) % len(centres)
        visits = close & ((turn < half) | ((turn == half) & (home[:, None] > cells))) & (turn > 0)
        row, cell = np.nonzero(visits)
        found.append((done + np.append(every, row), np.append(home, cell), np.arange(len(part) + len(row)) < len(part)))
        done += len(part)
    return tuple(np.concatenate(x) for x in zip(*found))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """One row per vector of ``vectors (vec_id, embedding)``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``least_cosine``; ``component_id`` is the smallest
    ``vec_id`` reachable over such links, and ``kept`` marks it.  Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, and neither do vectors of different lengths.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    ids = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = (
        ids.filter("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding"))
        .checkpoint()
    )
    found = None
    for size, count in sorted(map(tuple, distinct.groupBy("size").count().collect())):
        part = _compared(distinct.filter(F.col("size") == size), count, size, least_cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    links = found.groupBy("a").agg(F.sum("partners").alias("partners"))
    groups = linked_components(found.filter("b is not null").select("a", "b"))
    judged = (
        distinct.join(links, distinct["first_id"] == links["a"], "left")
        .join(groups, distinct["first_id"] == groups["node"], "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links"), F.coalesce("component", "first_id").alias("group"))
    )
    rows = ids.join(judged, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id")
    )
    return rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compared(distinct: DataFrame, count: int, size: int, least_cosine: float) -> DataFrame:
    """Rows ``(a, b, partners)``: how many vectors link with ``a``, or a link ``a, b`` that joins two groups."""
    cells = min(MOST_CELLS, -(-count // CELL))
    share = min(1.0, SAMPLE / count)
    sampled = distinct.filter(F.pmod(F.xxhash64("first_id"), F.lit(1_000_000)) < share * 1_000_000).select("first_id", "embedding").limit(2 * SAMPLE)
    drawn = sampled.toArrow().sort_by("first_id").column("embedding").combine_chunks()
    sample = drawn.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    centres = fit_cells(unit(sample), cells) if len(sample) else np.eye(1, size)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(2).flatten().to_numpy().reshape(-1, size)
                row, cell, home = cells_of(unit(rows), centres, least_cosine)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(home), *taken.columns], ["cell", "home", "first_id", "copies", "embedding"])

    vector = distinct.schema["embedding"].dataType.simpleString()
    placed = distinct.select("first_id", "copies", "embedding").mapInArrow(dealt, f"cell bigint, home boolean, first_id bigint, copies bigint, embedding {vector}").checkpoint()
    sizes = placed.groupBy("cell", "home").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))  # two rows per cell at most
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).alias("block")
    items = F.sort_array(F.collect_list(F.struct("first_id", "copies", "embedding")))
    blocks = placed.join(F.broadcast(sizes), ["cell", "home"]).groupBy("cell", "home", block).agg(items.alias("items")).checkpoint()
    own = blocks.filter("home").select("cell", F.floor(F.col("block") / BLOCKS).alias("part"), F.col("block").alias("own_block"), F.col("items").alias("own"))
    # The members of a crowded cell are parted among tasks, and every block goes to each part.
    parts = sizes.filter("home").select("cell", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / BLOCKS))).alias("part"))
    pairs = blocks.join(F.broadcast(parts), "cell").join(own, ["cell", "part"]).filter("not home or block <= own_block").select((F.col("home") & (F.col("block") == F.col("own_block"))).alias("same"), "items", "own")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, left, right in zip(*batch.columns):
                yield _links(left.values, right.values, same.as_py(), size, least_cosine)

    return pairs.mapInArrow(compare, "a bigint, b bigint, partners bigint")


def _links(left: pa.StructArray, right: pa.StructArray, same: bool, size: int, least_cosine: float) -> pa.RecordBatch:
    (a, n, x), (b, m, y) = ((s.field(0).to_numpy(), s.field(1).to_numpy(), unit(s.field(2).flatten().to_numpy().reshape(-1, size))) for s in (left, right))
    close = x @ y.T >= least_cosine
    if same:
        np.fill_diagonal(close, False)
    partners = [(a, close @ m)] if same else [(a, close @ m), (b, n @ close)]
    rows = ((int(i), len(a) + np.flatnonzero(close[i])) for i in np.flatnonzero(close.any(axis=1)))
    both = np.append(a, b)
    joined = np.array([(both[i], both[j]) for i, j in spanning_links(len(both), rows)], np.int64).reshape(-1, 2)
    ids, counts = (np.concatenate(c) for c in zip(*partners))
    ids, counts = ids[counts > 0], counts[counts > 0]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(ids, joined[:, 0])),
            pa.array(np.append(ids, joined[:, 1]), mask=np.arange(len(ids) + len(joined)) < len(ids)),
            pa.array(np.append(counts, np.zeros(len(joined), np.int64))),
        ],
        ["a", "b", "partners"],
    )
