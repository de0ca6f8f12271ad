"""Physical plans have the intended shape: no Python outside the page tokenizer,
no cartesian products, pruned scans and no stray shuffles."""

from __future__ import annotations

import contextlib
import io

from steedval.plans import queries


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


NO_PYTHON = [
    "height_in_inches",
    "canonical_breed",
    "breed_group",
    "keyword_flags",
    "skill_flags",
    "training_population",
    "dedup_listings",
    "duplicate_ads_report",
    "extract_listing_ids",
    "search_completeness",
    "category_counts",
    "price_by_breed",
    "stage_row_counts",
    "read_reject_ledger",
]


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    for name in NO_PYTHON:
        plan = plan_of(getattr(queries, name)(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} plan has {bad}"


def test_page_tokenizer_is_the_only_python_step(spark, sf001):
    from steedval.operators import pages
    from steedval.sources.tables import load_table

    parsed = pages.parsed_listings(load_table(spark, sf001, "ad_pages"), with_reason=True)
    for df in (queries.ad_cells(spark, sf001), queries.ad_price(spark, sf001), parsed):
        tree = plan_of(df, "simple")
        assert tree.count("ArrowEvalPython") == 1, tree
        assert "BatchEvalPython" not in tree


def test_flags_need_one_shuffle_and_no_join(spark, sf001):
    plan = plan_of(queries.keyword_flags(spark, sf001), "simple")
    # lines of the vocabulary's own subquery hang on a colon
    listings = [line for line in plan.splitlines() if not line.lstrip().startswith(":")]
    assert sum("Exchange" in line for line in listings) == 1  # the (source, row_no) deduplication
    assert "Join" not in plan and "SortAggregate" not in plan
    matching = [line for line in listings if "instr(" in line]
    assert matching and not any("lower(" in line for line in matching)  # text is lower-cased per row, not per term


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(queries.valid_listings(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,0)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in read and "html" not in read and "skills" not in read
