"""Cell extraction from stored ad pages.

Counting tables in document order (nested ones included) and collecting the
text of every ``td`` inside one of them needs a real tokenizer; a regular
expression cannot balance nested tables.  This module is the one Python step
of the page jobs: a vectorised Arrow UDF that tokenises each page with the
standard library's ``html.parser`` and returns, per page, the navy banner
cells, the number of tables and the cells of the ad table.  Everything after
it (positions, lines, parsing) is built-in Spark expressions.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Ship this module's code with the UDF, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AD_TABLE_INDEX = 4  # the ad sits in the fourth table of the page

PAGE_CELLS = T.StructType(
    [
        T.StructField("navy", T.ArrayType(T.StringType())),
        T.StructField("n_tables", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


class _CellCollector(HTMLParser):
    """Collects td texts: banner cells (class token ``navy``) and cells of one table."""

    def __init__(self, table_index: int):
        super().__init__(convert_charrefs=True)
        self.table_index = table_index
        self.n_tables = 0
        self.table_stack: list[int] = []
        self.open_cells: list[tuple[list[str], int]] = []  # (buffer, table depth at open)
        self.navy: list[list[str]] = []
        self.cells: list[list[str]] = []

    def _inside_target(self) -> bool:
        return self.table_index in self.table_stack

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.n_tables += 1
            self.table_stack.append(self.n_tables)
        elif tag == "td":
            buf: list[str] = []
            classes = " ".join(v or "" for k, v in attrs if k == "class").split()
            if "navy" in classes:
                self.navy.append(buf)
            if self._inside_target():
                self.cells.append(buf)
            self.open_cells.append((buf, len(self.table_stack)))

    def handle_endtag(self, tag):
        if tag == "td":
            if self.open_cells:
                self.open_cells.pop()
        elif tag == "table" and self.table_stack:
            depth = len(self.table_stack)
            while self.open_cells and self.open_cells[-1][1] >= depth:
                self.open_cells.pop()
            self.table_stack.pop()

    def handle_data(self, data):
        for buf, _ in self.open_cells:
            buf.append(data)


def page_cells_of(html: str | None, table_index: int = AD_TABLE_INDEX) -> dict:
    """Banner cells, table count and ad-table cells of one page (plain Python)."""
    if not html:
        return {"navy": [], "n_tables": 0, "cells": None}
    parser = _CellCollector(table_index)
    try:
        parser.feed(html)
        parser.close()
    except Exception:  # a page the tokenizer cannot read has no cells
        return {"navy": [], "n_tables": 0, "cells": None}
    cells = ["".join(b) for b in parser.cells] if parser.n_tables >= table_index else None
    return {"navy": ["".join(b) for b in parser.navy], "n_tables": parser.n_tables, "cells": cells}


ARROW_CELLS = to_arrow_type(PAGE_CELLS)
#: Pages whose cells are Python objects at a time: these take many times the memory of the page, and of the same cells in Arrow.
PAGES_AT_ONCE = 200


@F.arrow_udf(PAGE_CELLS)
def _page_cells_udf(html: pa.Array) -> pa.Array:
    parts = (html.slice(start, PAGES_AT_ONCE) for start in range(0, len(html), PAGES_AT_ONCE))
    found = [pa.array([page_cells_of(h.as_py()) for h in part], ARROW_CELLS) for part in parts]
    return pa.concat_arrays(found or [pa.array([], ARROW_CELLS)])


# Marked nondeterministic so the optimizer never copies the call into both a
# filter and a projection: each page is tokenised exactly once.
_page_cells_once = _page_cells_udf.asNondeterministic()


def page_cells(html: str | Column) -> Column:
    """Struct ``(navy, n_tables, cells)`` of a page's html column."""
    return _page_cells_once(F.col(html) if isinstance(html, str) else html)
