"""Exact ranked search over whole documents with ball trees of sparse vectors.

A document is a vector with one whole number per query term it holds: the term's weight times how much its occurrences
count in a document of that length.  A query's score is the sum of the numbers of its terms.  Every task arranges its
documents in trees of balls.  No document in a ball can score more than the ball's centre does plus its radius times
the length of the query, so the search opens the most promising ball first and stops when no ball left can beat the
hits it has.  Bounds are rounded up, and leaves are scored in whole numbers, so results equal those of scoring everything.
"""

from __future__ import annotations

import heapq
import itertools
import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steedval.llm import terms as terms_module
from steedval.llm.terms import words_in_parts
from steedval.session import new_run_dir

for _module in (sys.modules[__name__], terms_module):  # Python workers need no installed package
    cloudpickle.register_pickle_by_value(_module)

#: ASCII letters in lower case, digits and all bytes of other characters; the rest parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 20
#: Documents in one tree, and in a leaf.
TREE = 8192
LEAF = 256
#: A document of average length counts as ``FLAT + SLOPE``; SLOPE is the part that grows with its length.
FLAT, SLOPE = 50, 50
#: Lists of hits per query that are merged before the last step.
MERGED = 64


class Vectors(NamedTuple):
    """Sparse rows: row i has ``values`` of ``terms`` from ``ends[i]`` to ``ends[i + 1]``."""

    ids: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.ends))

    def take(self, chosen: np.ndarray) -> Vectors:
        sizes = np.diff(self.ends)[chosen]
        ends = np.append(0, np.cumsum(sizes))
        at = np.arange(ends[-1]) + np.repeat(self.ends[chosen] - ends[:-1], sizes)
        return Vectors(self.ids[chosen], ends, self.terms[at], self.values[at])


class Ball(NamedTuple):
    """A centre and the largest distance of a row from it; a leaf has ``rows``, other balls have ``inner`` ones."""

    centre: np.ndarray
    radius: float
    inner: tuple[Ball, ...]
    rows: Vectors | None

    def most(self, query: np.ndarray) -> float:
        """No row of the ball scores more."""
        return (float(self.centre[query].sum()) + math.sqrt(len(query)) * self.radius) * (1 + 1e-9) + 1


def ball_tree(vectors: Vectors, size: int) -> Ball:
    """The tree of ``vectors`` over ``size`` terms; each ball is halved along the line between two distant rows."""
    row, values, n = vectors.rows(), vectors.values.astype(float), len(vectors.ids)
    centre = np.bincount(vectors.terms, values, size) / n
    squares = np.bincount(row, values**2, n)

    def along(line: np.ndarray) -> np.ndarray:
        return np.bincount(row, values * line[vectors.terms], n)

    def dense(i: int) -> np.ndarray:
        found = np.zeros(size)
        found[vectors.terms[vectors.ends[i] : vectors.ends[i + 1]]] = values[vectors.ends[i] : vectors.ends[i + 1]]
        return found

    length = float(centre @ centre)
    apart = np.maximum(squares - 2 * along(centre) + length, 0)
    radius = math.sqrt(float((apart + 1e-11 * (squares + length)).max()))  # the differences above may round down
    if n <= LEAF:
        return Ball(centre, radius, (), vectors)
    one = dense(int(apart.argmax()))
    other = dense(int((squares - 2 * along(one)).argmax()))
    order = np.argsort(along(one - other), kind="stable")
    halves = (vectors.take(np.sort(half)) for half in (order[: n // 2], order[n // 2 :]))
    return Ball(centre, radius, tuple(ball_tree(half, size) for half in halves), None)


class Hits:
    """The best ``k`` hits of one query so far: highest score first, then smallest id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """Hits with a smaller score are of no use."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


def search(tree: Ball, query: np.ndarray, wanted: np.ndarray, hits: Hits) -> None:
    """Add the hits of ``query`` (its term numbers; ``wanted`` is true at them) in ``tree``, best balls first."""
    turn = itertools.count()
    waiting = [(-tree.most(query), next(turn), tree)]
    while waiting and -waiting[0][0] >= hits.least():
        ball = heapq.heappop(waiting)[2]
        for inner in ball.inner:
            heapq.heappush(waiting, (-inner.most(query), next(turn), inner))
        if ball.rows is not None:
            there = wanted[ball.rows.terms]
            scores = np.zeros(len(ball.rows.ids), np.int64)
            np.add.at(scores, ball.rows.rows()[there], ball.rows.values[there])
            hits.add(scores, ball.rows.ids)


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in lists."""
    return words_in_parts(text.translate(TERM_BYTES))


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Rows ``(doc_id, length, terms, counts)``: all terms of a document counted, and how often it holds each numbered one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                length, counts = 0, Counter()
                for words in terms_of(text.as_py() or b""):
                    length += len(words)
                    counts.update(map(numbers.get, words))
                counts.pop(None, None)
                lengths.append(length)
                found.append(list(counts))
                times.append(list(counts.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(counted, f"doc_id {ids}, length bigint, terms array<int>, counts array<int>")


def _best_hits(docs: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """Rows ``(query, doc_id, score)`` with at least the best ``k`` documents of each query."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    folder = new_run_dir(spark, "search")
    term_counts(docs, numbers).write.parquet(folder)
    counted = spark.read.parquet(folder)
    there, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.full(len(numbers), math.floor(1000 * math.log(2 * there + 2)), np.int64)
    for term, having in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        weights[term] = math.floor(1000 * math.log((2 * there + 2) / (2 * having + 1)))
    wanted = {query: np.array(sorted(numbers[t] for t in found)) for query, found in queries.items()}

    def vectors(rows: pa.Table) -> Vectors:
        found, counts = rows["terms"].combine_chunks(), rows["counts"].combine_chunks()
        sizes = np.diff(found.offsets.to_numpy())
        terms, times = found.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        size = FLAT + SLOPE * rows["length"].to_numpy() * there // max(total, 1)
        values = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(size, sizes)))
        return Vectors(rows["doc_id"].to_numpy(), np.append(0, np.cumsum(sizes)), terms, values)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict[int, Hits] = defaultdict(lambda: Hits(k))
        waiting: list[pa.RecordBatch] = []

        def read() -> None:
            rows = pa.Table.from_batches(waiting)
            for at in range(0, len(rows), TREE):
                tree = ball_tree(vectors(rows.slice(at, TREE)), len(numbers))
                for query, terms in wanted.items():
                    mask = np.zeros(len(numbers), bool)
                    mask[terms] = True
                    search(tree, terms, mask, hits[query])
            waiting.clear()

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= TREE:
                read()
        if waiting:
            read()
        for query, found in hits.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), query)), pa.array(found.ids), pa.array(found.scores)], ["query", "doc_id", "score"])

    useful = counted.filter("doc_id is not null and size(terms) > 0").select(F.col("doc_id").cast("bigint"), "length", "terms", "counts")
    return useful.mapInArrow(searched, "query bigint, doc_id bigint, score bigint")


def ranked(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The best ``k`` of ``docs (doc_id, text)`` for each of ``queries (item_id, text)``: ``item_id, rank, doc_id, score``.

    Ranks count from 1; equal scores come by ascending ``doc_id``.  Only documents that hold a term of the query are
    listed, so an empty or null text finds nothing and is not found.  Rows of one ``item_id`` form one query with all
    their terms.  Documents without an id count for term weights but are not listed, and a stored repeat of a document
    is listed like another document.  Queries are searched in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", F.col("text").cast("binary").alias("text")).filter("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    item = queries.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        texts: dict[object, set[bytes]] = defaultdict(set)
        for row in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts[row["item_id"]].update(*terms_of(bytes(row["text"])))
        named = [(number, name, terms) for number, (name, terms) in enumerate(texts.items()) if terms]
        if named:
            hits = _best_hits(docs, {number: terms for number, _, terms in named}, k)
            names = spark.createDataFrame([(number, name) for number, name, _ in named], f"query bigint, item_id {item}")
            part = _merged(hits, k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
            found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], f"item_id {item}, rank int, doc_id bigint, score bigint") if found is None else found


def _merged(hits: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of ``hits`` per query with their ranks; hits of many tasks are merged in two steps."""
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGED))
    some = hits.withColumn("part", part).withColumn("place", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order)))
    return some.filter(F.col("place") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)
