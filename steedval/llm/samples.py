"""Bounded samples of labelled texts for training, in which every label keeps its place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes are spread over so many places; a sample takes the first of them.
PLACES = 1 << 40


def drawn_per_label(rows: DataFrame, label: str, place: Column, sizes: dict[str, int], most: int) -> DataFrame:
    """About ``most`` of ``rows``, chosen by the hash ``place``: an equal part for every label, or all that it has.

    ``sizes`` tells how many different hashes each label has, about.
    """
    limits = [(name, most / len(sizes) / max(n, 1) * PLACES) for name, n in sizes.items()]
    limit = F.broadcast(rows.sparkSession.createDataFrame(limits, f"{label} string, up_to double"))
    return rows.join(limit, label).filter(F.pmod(place, F.lit(PLACES)) < F.col("up_to")).drop("up_to")


def texts_per_label(labelled: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[str, int]]:
    """Distinct texts of ``labelled (text, <label>)``, about ``most`` in total, and the number of rows per label.

    A rare label keeps its texts however large the table is.  Copies of a text count once, so a text with many copies
    does not displace others.
    """
    hashed = F.xxhash64("text")
    found = labelled.groupBy(label).agg(F.count("*").alias("rows"), F.approx_count_distinct(hashed).alias("texts")).collect()
    drawn = drawn_per_label(labelled, label, hashed, {r[label]: r["texts"] for r in found}, most)
    return drawn.select("text", label).distinct(), {r[label]: r["rows"] for r in found}
