"""Jobs over stored pages: listed ids and pagers of search-result pages, and
the fields of single-ad pages.

Search-result pages are read with regular expressions over their ``input``
and ``form`` tags.  Ad pages go through one vectorised tokenizer pass
(:func:`steedval.functions.html.page_cells`); the banner, the ad's cells by
position and every field parser after it are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.functions import fields
from steedval.functions.html import page_cells

# Value cells of the ad table by position; sold ads have one extra leading cell.
AD_CELL_POSITIONS = {
    "location": 2,
    "breed": 4,
    "foaled": 6,
    "gender": 8,
    "height": 10,
    "color": 14,
    "warmblood": 20,
    "temperament": 22,
    "registered": 26,
    "lease": 32,
    "sale": 34,
    "price": 36,
    "skills": 38,
    "description": 40,
}
MIN_AD_CELLS = 41
MIN_TABLES = 4

ID_INPUT_NAME = "form_horse_id"
PAGER_ACTION = "https://listings.example/show_list_pages.php"
AD_URL_PREFIX = "https://listings.example/ad/"

_TAG_INPUT = r"(?is)<input\b[^>]*>"
_TAG_FORM = r"(?is)<form\b.*?</form\s*>"


def attribute(tag: Column, name: str) -> Column:
    """Value of an attribute in one tag (name case-insensitive, either quoting); null when absent."""
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
    dq = F.regexp_extract(tag, pattern, 1)
    sq = F.regexp_extract(tag, pattern, 2)
    bare = F.regexp_extract(tag, pattern, 3)
    present = tag.rlike(pattern)
    return F.when(present, F.concat(dq, sq, bare))


def unescape_basic(c: Column) -> Column:
    """Decode the named entities common in attribute values (``&amp;`` last)."""
    out = c
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\u00a0"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def listed_ids(result_pages: DataFrame) -> DataFrame:
    """One row per id input of each page in document order: ``page fields..., position, ad_id``.

    Inputs named exactly ``form_horse_id`` whose value is one or more ASCII
    digits are kept; ``position`` numbers the kept inputs of a page from 0.
    """
    tags = F.regexp_extract_all(F.col("html"), F.lit(_TAG_INPUT), 0)
    values = F.transform(
        F.filter(tags, lambda t: attribute(t, "name") == ID_INPUT_NAME),
        lambda t: attribute(t, "value"),
    )
    kept = F.filter(values, lambda v: v.rlike("^[0-9]+$"))
    exploded = result_pages.select(
        "page_id", "crawl_id", "source", "page_no", "fetched_at", F.posexplode(kept).alias("position", "value")
    )
    return exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "crawl_id",
        "source",
        "page_no",
        "fetched_at",
        F.col("value").try_cast("long").alias("ad_id"),
    ).filter(F.col("ad_id").isNotNull())


def has_next_page(html: Column) -> Column:
    """A form posting to the pager URL with an input whose decoded value contains ``Next``."""
    forms = F.regexp_extract_all(html, F.lit(_TAG_FORM), 0)

    def is_pager(form: Column) -> Column:
        open_tag = F.regexp_extract(form, r"(?is)^<form\b[^>]*>", 0)
        inputs = F.regexp_extract_all(form, F.lit(_TAG_INPUT), 0)
        offers_next = F.exists(inputs, lambda t: F.coalesce(unescape_basic(attribute(t, "value")).contains("Next"), F.lit(False)))
        return F.coalesce(attribute(open_tag, "action") == PAGER_ACTION, F.lit(False)) & offers_next

    return F.coalesce(F.exists(forms, is_pager), F.lit(False))


def crawl_runs(result_pages: DataFrame) -> DataFrame:
    """Per crawl and source: when the run began, its pages and last page number, and whether it reached the last page."""
    pages = result_pages.select("crawl_id", "source", "page_no", "fetched_at", has_next_page(F.col("html")).alias("has_next"))
    runs = pages.groupBy("crawl_id", "source").agg(
        F.min("fetched_at").alias("began_at"),
        F.count("*").alias("pages"),
        F.max("page_no").alias("last_page_no"),
        # several stored copies of the last page: incomplete if any offers a next page
        F.max(F.struct("page_no", F.col("has_next").cast("int"))).alias("__last"),
    )
    return runs.withColumn("complete", F.col("__last.col2") == 0).drop("__last")


def search_completeness(result_pages: DataFrame) -> DataFrame:
    """Per crawl and source: pages stored, last page number, completeness and distinct listed ids."""
    ids = listed_ids(result_pages).groupBy("crawl_id", "source").agg(F.count_distinct("ad_id").alias("listed_ids"))
    return (
        crawl_runs(result_pages)
        .join(ids, ["crawl_id", "source"], "left")
        .select("crawl_id", "source", "pages", "last_page_no", "complete", F.coalesce("listed_ids", F.lit(0)).cast("long").alias("listed_ids"))
    )


def delisted_ads(result_pages: DataFrame) -> DataFrame:
    """Every ad ever listed with its first and last listing, and whether it is ``gone`` from the search results.

    An ad is gone when each source that listed it was searched to the last page in a run that began after the ad's
    last listing there.  Runs that stopped early prove nothing, but the ads on their pages count as listed.
    """
    searched = crawl_runs(result_pages).filter("complete").groupBy("source").agg(F.max("began_at").alias("searched_at"))
    listed = listed_ids(result_pages).groupBy("ad_id", "source").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return listed.join(searched, "source", "left").groupBy("ad_id").agg(
        F.min("first").alias("first_listed_at"),
        F.max("last").alias("last_listed_at"),
        F.bool_and(F.coalesce(F.col("searched_at") > F.col("last"), F.lit(False))).alias("gone"),
    )


def first_listing(listed: DataFrame) -> DataFrame:
    """Per listed id: source and time of its earliest listing page (ties: source, then page)."""
    best = F.min(F.struct("fetched_at", "source", "page_id")).alias("__first")
    return listed.groupBy("ad_id").agg(best).select(
        "ad_id", F.col("__first.source").alias("source"), F.col("__first.fetched_at").alias("first_seen_at")
    )


def discover_new_ads(result_pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Listed ids absent from the seen set, with their ad URL and first listing."""
    seen_ids = seen.select("ad_id").distinct()
    fresh = first_listing(listed_ids(result_pages)).join(seen_ids, "ad_id", "left_anti")
    url = F.concat(F.lit(AD_URL_PREFIX), F.col("ad_id").cast("string"), F.lit(".html"))
    return fresh.select("ad_id", "source", url.alias("url"), "first_seen_at")


def merge_seen_ids(seen: DataFrame, result_pages: DataFrame) -> DataFrame:
    """The seen set grown by listed ids: stored rows win; new ids take their first listing."""
    stored = seen.groupBy("ad_id").agg(F.min(F.struct("seen_at", "source")).alias("__s")).select(
        "ad_id", F.col("__s.source").alias("source"), F.col("__s.seen_at").alias("seen_at")
    )
    found = first_listing(listed_ids(result_pages)).select("ad_id", "source", F.col("first_seen_at").alias("seen_at"))
    new = found.join(stored.select("ad_id"), "ad_id", "left_anti")
    return stored.unionByName(new)


# ---------------------------------------------------------------- ad pages


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give the Python tokenizer every core: few input splits (small files) are spread out.

    Large inputs already arrive in at least as many splits as there are cores
    and are left as they are, so they pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def with_page_cells(ad_pages: DataFrame) -> DataFrame:
    """Adds ``pc`` (banner cells, table count, ad cells) from one tokenizer pass."""
    return spread_for_python(ad_pages).withColumn("pc", page_cells(F.col("html")))


def _banner(pc: Column) -> Column:
    navy = pc["navy"]
    return F.when(F.size(navy) >= 2, F.get(navy, 1)).when(F.size(navy) == 1, F.get(navy, 0))


def sale_status(cells: DataFrame) -> DataFrame:
    """Banner text and sold flags of pages with a navy cell."""
    banner = _banner(F.col("pc"))
    return cells.filter(F.size("pc.navy") >= 1).select(
        "page_id",
        "ad_id",
        banner.alias("banner"),
        (banner.contains("SOLD") | banner.contains("SALE PEND")).alias("sold"),
        banner.contains("SOLD HERE").alias("sold_here"),
    )


def _sold(pc: Column) -> Column:
    banner = _banner(pc)
    return F.coalesce(banner.contains("SOLD") | banner.contains("SALE PEND"), F.lit(False))


def readable(pc: Column) -> Column:
    """A banner, at least four tables and enough cells in the ad table."""
    need = F.lit(MIN_AD_CELLS) + _sold(pc).cast("int")
    return (
        (F.size(pc["navy"]) >= 1)
        & (pc["n_tables"] >= MIN_TABLES)
        & pc["cells"].isNotNull()
        & (F.size(pc["cells"]) >= need)
    )


def ad_cells(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fourteen value cells of every readable page, shifted by one for sold ads."""
    pc = F.col("pc")
    sold = _sold(pc)
    shift = sold.cast("int")
    cols = [F.get(pc["cells"], F.lit(p) + shift).alias(f"{name}_cell") for name, p in AD_CELL_POSITIONS.items()]
    return cells.filter(readable(pc)).select("page_id", "ad_id", sold.alias("sold"), *cols, *keep)


def cell_fields(cells: DataFrame) -> DataFrame:
    """Every raw listing field parsed from the cells of :func:`ad_cells` (keeps the input columns)."""
    location = fields.line("location_cell", 1)
    foaled = fields.foaled_date(fields.first_line("foaled_cell"))
    return cells.withColumns(
        {
            "location": location,
            "zip": fields.zip_from_location(location),
            "breed_text": F.col("breed_cell"),
            "breed": fields.breed_from_cell("breed_cell"),
            "foaled": foaled,
            "height": fields.line("height_cell", 1),
            "price": fields.price_from_text(fields.first_line("price_cell")),
            "warmblood": fields.yes_flag("warmblood_cell"),
            "registered": fields.yes_flag("registered_cell"),
            "for_sale": fields.not_no_flag("sale_cell"),
            "for_lease": fields.yes_flag("lease_cell"),
            "gender": fields.first_line("gender_cell"),
            "color": fields.first_line("color_cell"),
            "temperament": fields.temperament_from_text(fields.first_line("temperament_cell")),
            "description": F.col("description_cell"),
            "skills": fields.skills_from_cell("skills_cell"),
        }
    )


def rejection_reason(html: Column, pc: Column) -> Column:
    """Null for a page that parses; otherwise the first reason it cannot be parsed."""
    shift = _sold(pc).cast("int")
    foaled_line = fields.first_line(F.get(pc["cells"], F.lit(AD_CELL_POSITIONS["foaled"]) + shift))
    height_line = fields.line(F.get(pc["cells"], F.lit(AD_CELL_POSITIONS["height"]) + shift), 1)
    need = F.lit(MIN_AD_CELLS) + shift
    return (
        F.when(html.isNull() | (html == ""), F.lit("empty page"))
        .when(pc["n_tables"] < MIN_TABLES, F.lit("fewer than four tables"))
        .when(F.size(pc["navy"]) < 1, F.lit("no status banner"))
        .when(F.coalesce(F.size(pc["cells"]), F.lit(0)) < need, F.lit("ad table has too few cells"))
        .when(
            fields.foaled_date(foaled_line).isNull(),
            F.concat(F.lit("unreadable foaled date: "), F.coalesce(foaled_line, F.lit(""))),
        )
        .when(
            ~F.coalesce(fields.height_line_readable(height_line), F.lit(False)),
            F.concat(F.lit("unreadable height: "), F.coalesce(height_line, F.lit(""))),
        )
    )


LISTING_FIELDS = [
    "breed",
    "breed_text",
    "price",
    "color",
    "location",
    "age",
    "zip",
    "height",
    "temperament",
    "warmblood",
    "sold",
    "sold_here",
    "gender",
    "for_sale",
    "for_lease",
    "registered",
    "skills",
    "description",
]


def parsed_listings(ad_pages: DataFrame, with_reason: bool = False) -> DataFrame:
    """Pages as raw listing fields, in one pass over the tokenized pages.

    Returns accepted pages only, or (``with_reason``) every page with its
    ``reason`` and ``accepted`` columns, listing fields null when rejected.
    Keeps ``page_id``, ``ad_id``, ``source`` and ``fetched_at``.
    """
    cells = with_page_cells(ad_pages)
    pc = F.col("pc")
    shift = _sold(pc).cast("int")
    reason = rejection_reason(F.col("html"), pc)
    staged = cells.select(
        "page_id",
        "ad_id",
        "source",
        "fetched_at",
        reason.alias("reason"),
        _sold(pc).alias("sold"),
        F.coalesce(_banner(pc).contains("SOLD HERE"), F.lit(False)).alias("sold_here"),
        *[F.get(pc["cells"], F.lit(p) + shift).alias(f"{name}_cell") for name, p in AD_CELL_POSITIONS.items()],
    )
    if not with_reason:
        staged = staged.filter(F.col("reason").isNull())
    parsed = cell_fields(staged).withColumn("age", fields.age_in_years(F.col("foaled"), F.to_date("fetched_at")))
    accepted = F.col("reason").isNull()
    out_fields = [F.when(accepted, F.col(c)).alias(c) for c in LISTING_FIELDS]
    extra = [accepted.alias("accepted"), "reason"] if with_reason else []
    return parsed.select("page_id", "ad_id", "source", "fetched_at", *extra, *out_fields)
