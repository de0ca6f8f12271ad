"""Every job as a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding the stored tables as ``<name>.parquet``
(see :mod:`steedval.sources.tables`).  Each function reads the whole tables
it needs, composes operators and returns a DataFrame; jobs that also write
(batches, ledgers, the seen set, models, clean tables) write under the
session's work folder (:func:`steedval.session.work_dir`).  Where such a job
takes ``out_dir``, it keeps its tables there from run to run; without it, each
run starts a folder of its own.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.util import JavaMLReader
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steedval.functions import fields
from steedval.operators import features, listings, lookups, market, models, neighbours, pages, reports, stats
from steedval.operators.models import ModelStore
from steedval.session import checkpoint_dir, new_run_dir
from steedval.sources import csv_layouts
from steedval.sources.stores import SeenSet, VersionedTable, write_partitioned
from steedval.sources.tables import Tables

KEY = ["source", "row_no"]


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _store(spark: SparkSession) -> ModelStore:
    return ModelStore.for_session(spark)


# ---------------------------------------------------------------- fields and lookups


def height_in_inches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inches from every stored listing's height text (hands or inches); unreadable or zero is null."""
    rows = listings.distinct_listings(_tables(spark, base_dir).raw_listings, ["height"])
    return rows.select("source", "row_no", "height", fields.height_to_inches("height").alias("inches"))


def canonical_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gelding, Mare or Stallion through the alias vocabulary, else the empty string."""
    t = _tables(spark, base_dir)
    rows = listings.distinct_listings(t.raw_listings, ["gender"])
    return lookups.canonical_gender(rows, t.vocab_terms).select("source", "row_no", "gender", "gender_canonical")


def female_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the gender text names a female horse (Mare or Filly, case-sensitive)."""
    rows = listings.distinct_listings(_tables(spark, base_dir).raw_listings, ["gender"])
    female = F.coalesce((F.col("gender").contains("Mare") | F.col("gender").contains("Filly")).cast("int"), F.lit(0))
    return rows.select("source", "row_no", "gender", female.alias("female"))


FILL_COLUMNS = ["id", "color", "gender", "height", "description", "temperament", "warmblood", "registered", "for_sale", "for_lease"]


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing listing values replaced by one constant per column; absent columns ignored."""
    rows = listings.distinct_listings(_tables(spark, base_dir).raw_listings, FILL_COLUMNS)
    return listings.fill_defaults(rows).select("source", "row_no", *FILL_COLUMNS)


def canonical_breed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vocabulary breed per listing: exact name, else first listed breed in the text, else Unknown."""
    t = _tables(spark, base_dir)
    rows = listings.distinct_listings(t.raw_listings, ["breed", "breed_text"])
    return lookups.canonical_breed(rows, t.vocab_terms).select("source", "row_no", "breed", "breed_text", "breed_canonical")


def breed_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's breed group from its canonical breed, Other by default."""
    t = _tables(spark, base_dir)
    rows = listings.distinct_listings(t.raw_listings, ["breed", "breed_text"])
    canon = lookups.canonical_breed(rows, t.vocab_terms)
    return lookups.breed_group(canon, t.breed_group_map).select("source", "row_no", "breed_canonical", "breed_group")


def invert_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breed-to-group lookup from the group-to-members taxonomy; first-listed group wins."""
    return lookups.invert_taxonomy(_tables(spark, base_dir).breed_taxonomy)


def log_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 of every positive price, with ten to that power as a round-trip check."""
    rows = listings.distinct_listings(_tables(spark, base_dir).raw_listings, ["price"]).filter(F.col("price") > 0)
    lp = fields.log10_price("price")
    return rows.select("source", "row_no", "price", lp.alias("log_price"), fields.pow10(lp).alias("price_back"))


def skills_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's skills list as one text, entries joined by ', ' in order."""
    rows = listings.distinct_listings(_tables(spark, base_dir).raw_listings, ["skills"])
    return rows.select("source", "row_no", fields.skills_text("skills").alias("skills_text"))


def description_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased description and its length in code points."""
    rows = listings.distinct_listings(_tables(spark, base_dir).raw_listings, ["description"])
    low = fields.description_lower("description")
    return rows.select("source", "row_no", low.alias("description_lower"), F.length(low).cast("int").alias("desc_len"))


# ---------------------------------------------------------------- filters


def valid_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with an ad id, a positive price and a real non-negative age."""
    return listings.valid_listings(_tables(spark, base_dir).raw_listings).select("source", "row_no", "id", "price", "age")


def dedup_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid row per ad id: smallest source, then row number."""
    return listings.dedup_listings(_tables(spark, base_dir).raw_listings).select("id", "source", "row_no", "price")


def _training(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    t = _tables(spark, base_dir)
    return listings.training_population(t.raw_listings, t.vocab_terms, t.breed_group_map, extra)


def training_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated listings a price model may learn from, with features and log price."""
    return _training(spark, base_dir).select(*listings.TRAINING_COLUMNS)


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings marked when priced above 100,000 or below 0."""
    return listings.price_outliers(_tables(spark, base_dir).raw_listings)


def training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base features, skill flags in vocabulary order, label and lower-cased description."""
    t = _tables(spark, base_dir)
    train = _training(spark, base_dir, ("skills", "description"))
    return features.with_skill_flags(train, t.vocab_terms).select(
        "id",
        "age",
        "gender",
        "inches",
        "color",
        "breed",
        "log_price",
        "skill_flags",
        fields.description_lower("description").alias("description_lower"),
    )


def keyword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and keyword stem: 1 when the lower-cased description contains it."""
    t = _tables(spark, base_dir)
    rows = listings.distinct_listings(t.raw_listings, ["description"])
    return features.keyword_flags(rows, t.vocab_terms)


def skill_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and vocabulary skill: 1 when the flattened skills text contains it."""
    t = _tables(spark, base_dir)
    rows = listings.distinct_listings(t.raw_listings, ["skills"])
    return features.skill_flags(rows, t.vocab_terms)


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of breed, colour, gender and group: rank among sorted distinct values."""
    return features.category_codes(_training(spark, base_dir))


def label_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories encoded to codes and decoded back; a code outside the range is an error."""
    train, names = _training(spark, base_dir), features.CATEGORY_COLUMNS
    codes = features.category_codes(train, names)
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names]))
    decoded = features.decode_values(features.encode_values(train.select("id", values), codes), codes)
    back = [F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in names]
    return decoded.groupBy("id").agg(*back).select("id", "breed", "color", "gender", "breed_group")


def duplicate_ads_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids stored more than once, how the copies differ and which copy cleaning keeps."""
    return reports.duplicate_ads_report(_tables(spark, base_dir).raw_listings)


# ---------------------------------------------------------------- search pages and seen set


def extract_listing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad id listed on each stored search-result page, in page order."""
    ids = pages.listed_ids(_tables(spark, base_dir).result_pages)
    return ids.select("page_id", "position", "crawl_id", "source", "page_no", "ad_id")


def search_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl and source: whether the stored run of result pages reached its last page."""
    return pages.search_completeness(_tables(spark, base_dir).result_pages)


def delisted_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad ever listed in search results, and whether complete later searches no longer show it."""
    return pages.delisted_ads(_tables(spark, base_dir).result_pages)


def discover_new_ads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """New listed ids with their URLs; writes them for the fetcher and grows a seen set.

    The seen set layers all additions made under ``out_dir`` over the stored
    ``seen_ads`` table, which is read, never copied or changed.  A second run
    with the same ``out_dir`` finds nothing new.
    """
    t = _tables(spark, base_dir)
    out = out_dir or new_run_dir(spark, "discover")
    seen = SeenSet(spark, f"{out}/seen", base=t.seen_ads)
    found = f"{out}/new_ads/version={seen.next_version()}"
    pages.discover_new_ads(t.result_pages, seen.current()).write.mode("overwrite").parquet(found)
    new = spark.read.parquet(found)
    seen.add(new.select("ad_id", "source", F.col("first_seen_at").alias("seen_at")))
    return new


def merge_seen_ids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seen set grown by ids listed on result pages, committed as one new version that replaces the last."""
    t = _tables(spark, base_dir)
    seen = SeenSet(spark, f"{out_dir or new_run_dir(spark, 'merge-seen')}/seen", base=t.seen_ads)
    seen.commit(pages.merge_seen_ids(seen.current(), t.result_pages))
    return seen.current()


def assign_batches(spark: SparkSession, base_dir: str, size: int = 1000, start: int = 0, out_dir: str | None = None) -> DataFrame:
    """Each source's sorted ad ids cut into batches, every batch stored as its own partition."""
    t = _tables(spark, base_dir)
    pairs = t.seen_ads.select("source", "ad_id").distinct()
    ranked = stats.rank_within(pairs, ["source"], "ad_id", out="__r")
    r = F.col("__r") - 1
    batched = ranked.select(
        "source",
        "ad_id",
        F.floor(r / size).cast("int").alias("batch"),
        (r % size).cast("int").alias("position"),
    ).filter(F.col("batch") >= start)
    out = f"{out_dir or new_run_dir(spark, 'batches')}/ids"
    write_partitioned(batched, out, ["source", "batch"])
    # declared types, so partition values such as a numeric-looking source stay as written
    stored = spark.read.schema("ad_id long, position int, source string, batch int").parquet(out)
    return stored.select("source", "ad_id", "batch", "position")


def read_reject_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines classified as ad ids, error messages or blanks."""
    led = _tables(spark, base_dir).reject_lines
    t = F.regexp_replace("line", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    kind = F.when(t.rlike("^[0-9]+$"), "id").when(t == "", "blank").otherwise("message")
    return led.select(
        "source",
        "batch",
        "line_no",
        kind.alias("kind"),
        F.when(kind == "id", t.try_cast("long")).alias("ad_id"),
        F.when(kind == "message", t).alias("message"),
    )


def listings_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing batches written as old- and new-layout CSV and read back by column name."""
    raw = _tables(spark, base_dir).raw_listings
    path = f"{new_run_dir(spark, 'csv')}/batches"
    csv_layouts.write_by_layout(raw, path)
    return csv_layouts.read_listing_csv(spark, f"{path}/*/*.csv")


# ---------------------------------------------------------------- ad pages


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.with_page_cells(_tables(spark, base_dir).ad_pages)


def ad_sale_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banner of every ad page and whether it marks the ad sold, pending or sold here."""
    return pages.sale_status(_cells(spark, base_dir))


def ad_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen value cells of every readable ad page."""
    return pages.ad_cells(_cells(spark, base_dir))


def _fields(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = pages.ad_cells(_cells(spark, base_dir), keep=("fetched_at",))
    return pages.cell_fields(cells)


def ad_location_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place line and postal code of every readable ad page."""
    return _fields(spark, base_dir).select("page_id", "location", "zip")


def ad_breed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The breed the seller typed, from the breed cell of every readable ad page."""
    return _fields(spark, base_dir).select("page_id", "breed_text", "breed")


def ad_age_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foaled month and age in years as of the page's fetch date."""
    f = _fields(spark, base_dir)
    return f.select("page_id", "foaled", fields.age_in_years(F.col("foaled"), F.to_date("fetched_at")).alias("age"))


def ad_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asking price in whole dollars; 0 for anything but a plain amount."""
    return _fields(spark, base_dir).select("page_id", "price")


def ad_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warmblood, registered, for sale and for lease flags."""
    return _fields(spark, base_dir).select("page_id", "warmblood", "registered", "for_sale", "for_lease")


def ad_text_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender, colour, temperament and description."""
    return _fields(spark, base_dir).select("page_id", "gender", "color", "temperament", "description")


def ad_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The skills list of every readable ad page."""
    return _fields(spark, base_dir).select("page_id", "skills")


def parse_ad_pages(spark: SparkSession, base_dir: str, batch_size: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Accept or reject every ad page; store accepted ads in batches and rejects in ledgers.

    Ids are numbered per source in ascending order and cut into batches of
    ``batch_size``; each ad keeps its accepted page with the smallest page id.
    Ledgers, then listings are written per ``(source, batch)`` partition.
    """
    t = _tables(spark, base_dir)
    run = out_dir or new_run_dir(spark, "parse")
    # Stored once, since every page is read for its ledger, its listing and the result.
    pages.parsed_listings(t.ad_pages, with_reason=True).write.mode("overwrite").parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    ids = parsed.select("source", "ad_id").distinct()
    ranked = stats.rank_within(ids, ["source"], "ad_id", out="__r")
    numbered = ranked.select(
        "source", "ad_id", (F.col("__r") - 1).alias("row_no"), F.floor((F.col("__r") - 1) / batch_size).cast("int").alias("batch")
    )
    accepted = listings.first_per_key(
        parsed.filter("accepted"), "ad_id", ["page_id"], ["source", "fetched_at", *pages.LISTING_FIELDS]
    )
    rows = accepted.join(numbered, ["source", "ad_id"]).select(
        F.col("ad_id").alias("id"),
        "source",
        "batch",
        "row_no",
        *pages.LISTING_FIELDS,
        F.col("fetched_at").alias("scraped_at"),
    )
    rejects = parsed.filter(~F.col("accepted")).join(numbered, ["source", "ad_id"]).select(
        "source", "batch", F.col("ad_id").alias("id"), "page_id", "reason"
    )
    # One task holds a whole batch, so each partition gets one file.
    write_partitioned(rejects.repartition("source", "batch"), f"{run}/rejects", ["source", "batch"])
    write_partitioned(rows.repartition("source", "batch"), f"{run}/listings", ["source", "batch"])
    return parsed.select("page_id", "ad_id", "source", "accepted", "reason")


# ---------------------------------------------------------------- cleaning


CLEAN_COLUMNS = [
    "source", "row_no", "id", "breed", "breed_group", "gender", "inches", "price", "log_price", "age", "color", "zip",
    "temperament", "warmblood", "sold", "sold_here", "for_sale", "for_lease", "registered", "skills", "description",
    "desc_len",
]


def clean_listings(raw: DataFrame, vocab: DataFrame, group_map: DataFrame) -> DataFrame:
    """Valid rows with canonical categories, inches, log price, flat skills, lower-cased text and flags."""
    valid = raw.filter(listings.is_valid()).distinct()
    canon = listings.with_canonical_fields(valid, vocab, group_map)
    flagged = features.wide_flags(canon, vocab)
    low = fields.description_lower("description")
    out = flagged.withColumns(
        {
            "breed": F.col("breed_canonical"),
            "gender": F.col("gender_canonical"),
            "log_price": fields.log10_price("price"),
            "skills": fields.skills_text("skills"),
            "description": low,
            "desc_len": F.length(low).cast("int"),
        }
    )
    flag_cols = [c for c in flagged.columns if c.startswith("kw_") or c.startswith("skill_")]
    return out.select(*CLEAN_COLUMNS, *flag_cols)


def clean_listings_core(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored clean table: written as Parquet and CSV, with stage row counts beside it."""
    t = _tables(spark, base_dir)
    run = out_dir or new_run_dir(spark, "clean")
    clean = clean_listings(t.raw_listings, t.vocab_terms, t.breed_group_map)
    clean.write.mode("overwrite").parquet(f"{run}/clean.parquet")
    stored = spark.read.parquet(f"{run}/clean.parquet")
    stored.write.mode("overwrite").options(header="true", multiLine="true", escape='"').csv(f"{run}/clean.csv")
    stage_row_counts(spark, base_dir).write.mode("overwrite").parquet(f"{run}/stage_counts.parquet")
    return stored.select(*CLEAN_COLUMNS)


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows entering cleaning and surviving each filter, per source and overall."""
    t = _tables(spark, base_dir)
    kept = listings.dedup_listings(t.raw_listings, listings.TRAINING_RAW_COLUMNS)
    judged = listings.with_canonical_fields(kept, t.vocab_terms).select("source", listings.is_trainable().alias("trainable"))
    return reports.stage_row_counts(t.raw_listings, judged)


# ---------------------------------------------------------------- models


def _train_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.10, seed: int = 1) -> DataFrame:
    train = _training(spark, base_dir)
    return train.withColumn("split", models.split_of(F.col("id"), test_fraction, seed))


def _folded(training: DataFrame, k: int = 3) -> DataFrame:
    """The train split of ``training``, which should be stored, with its folds; stored for the fits and scores of all folds."""
    rows = training.filter(models.split_of(F.col("id")) == "train")
    return rows.join(models.assign_folds(rows.select("id"), k), "id").checkpoint()


def _with_skills(spark: SparkSession, base_dir: str) -> tuple[DataFrame, models.Preset]:
    """Training rows with one 0/1 column per vocabulary skill, and the main preset that learns from them too."""
    skills = features.terms_of(_tables(spark, base_dir).vocab_terms, "skill")
    names = features.flag_names("skill_", skills)
    text = fields.skills_text("skills")
    rows = _training(spark, base_dir, ("skills",)).withColumns({n: features.contains_flag(text, s) for n, s in zip(names, skills)})
    return rows.drop("skills"), replace(models.PRESETS["main"], name="all_features", features=(*models.FEATURES, *names))


def _stored_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training rows, stored once, since their key, fits and scores each read them."""
    checkpoint_dir(spark)
    return _training(spark, base_dir).checkpoint()


def _data_key(training: DataFrame) -> str:
    """Names the training data by its content, so that changed rows or rules lead to a new fit."""
    return models.fingerprint(training, models.TRAIN_HASH_COLUMNS)


def _full_model(spark: SparkSession, base_dir: str, preset: str = "main", refit: bool = False):
    train = _stored_training(spark, base_dir)
    return train, models.fit_cached(_store(spark), train, preset, "all", data_key=_data_key(train), refit=refit)


def _oof(spark: SparkSession, base_dir: str, preset: str = "main", k: int = 3) -> DataFrame:
    train = _stored_training(spark, base_dir)
    return _stored_oof(_folded(train, k), preset, k, _data_key(train))


def _stored_oof(folded: DataFrame, preset: str | models.Preset, k: int, data_key: str | None) -> DataFrame:
    # Reports read predictions in several passes; a checkpoint in the shared
    # folder stores them once instead of rescoring with every fold model.
    return models.out_of_fold(_store(folded.sparkSession), folded, k, preset, data_key=data_key).checkpoint()


def _model_and_oof(training: DataFrame, preset: str | models.Preset, data_key: str) -> tuple[PipelineModel, DataFrame]:
    """The model of all rows of ``training``, which should be stored, and predictions of models that never saw the row.

    All are fitted at the same time, since one fit keeps few cores busy.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        model = pool.submit(models.fit_cached, _store(training.sparkSession), training, preset, "all", data_key=data_key)
        predictions = _stored_oof(_folded(training), preset, 3, data_key)
        return model.result(), predictions


def _holdout_model(spark: SparkSession, base_dir: str, preset: str = "main", test_fraction: float = 0.10, stored: DataFrame | None = None):
    training = _stored_training(spark, base_dir) if stored is None else stored
    rows = training.withColumn("split", models.split_of(F.col("id"), test_fraction))
    train = rows.filter(F.col("split") == "train")
    subset = "train" if test_fraction == 0.10 else f"train-but-{test_fraction}"
    return rows, models.fit_cached(_store(spark), train, preset, subset=subset, data_key=_data_key(rows))


def _holdout(spark: SparkSession, base_dir: str, preset: str = "main", test_fraction: float = 0.10) -> DataFrame:
    checkpoint_dir(spark)
    rows, model = _holdout_model(spark, base_dir, preset, test_fraction)
    return models.predict_log(model, rows.filter(F.col("split") == "test"), preset).checkpoint()


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible tenth of the training ids held out for testing."""
    return models.train_test_split(_training(spark, base_dir))


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The train split cut into three folds of near-equal size."""
    rows = _train_split(spark, base_dir).filter(F.col("split") == "train")
    return models.assign_folds(rows.select("id"), 3)


def train_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store the main model on every training listing, always anew; in-sample fitted log prices."""
    train, model = _full_model(spark, base_dir, refit=True)
    scored = models.predict_log(model, train, out="fitted_log_price")
    return scored.select("id", "log_price", "fitted_log_price")


def _cv_report(predictions: DataFrame) -> DataFrame:
    return models.with_mean_row(models.regression_metrics(predictions, ["fold"]))


def cross_validate_price_model(spark: SparkSession, base_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validated errors of the main model, per fold and their plain mean."""
    return _cv_report(_oof(spark, base_dir, "main", folds))


def cross_validate_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same cross-validation with a random forest of the main model's settings."""
    return _cv_report(_oof(spark, base_dir, "forest"))


def cross_validate_all_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same cross-validation with every skill flag as a further feature; also stores such a model of all rows."""
    checkpoint_dir(spark)
    rows, preset = _with_skills(spark, base_dir)
    rows = rows.checkpoint()
    key = models.fingerprint(rows, models.training_columns(preset))
    return _cv_report(_model_and_oof(rows, preset, key)[1])


def model_store_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored fit with its training rows and time, and whether today's tables still give the same rows.

    The main model of all rows and that of the train split are fitted first if they are missing.
    """
    checkpoint_dir(spark)
    with_skills, all_features = _with_skills(spark, base_dir)
    rows, main = with_skills.checkpoint(), models.PRESETS["main"]
    train = rows.select(*listings.TRAINING_COLUMNS)
    with ThreadPoolExecutor(max_workers=1) as pool:  # one fit keeps few cores busy
        of_split = pool.submit(_holdout_model, spark, base_dir, stored=train)
        models.fit_cached(_store(spark), train, main, "all", data_key=_data_key(train))
        of_split.result()
    folded = _folded(rows)
    subsets = {"all": rows, "train": folded} | {f"cv3f{i}": folded.filter(F.col("fold") != i) for i in range(3)}
    today = [
        f"{name} {models.fingerprint(part, models.training_columns(preset))}" for preset in (main, all_features) for name, part in subsets.items()
    ]
    current = F.concat_ws(" ", "subset", "training_hash").isin(today)
    return _store(spark).fits(spark).withColumn("current", current)


def compare_model_presets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cross-validated errors of every preset on the same folds."""
    names = ["main", "exploratory", "defaults", "forest"]
    train = _stored_training(spark, base_dir)
    folded, key = _folded(train), _data_key(train)

    def mean_row(name: str) -> DataFrame:
        mean = _cv_report(_stored_oof(folded, name, 3, key)).filter(F.col("fold") == "mean")
        return mean.select(F.lit(name).alias("preset"), *models.METRIC_COLUMNS)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        parts = list(pool.map(mean_row, names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each train-split listing with the price predicted by the model of the other folds."""
    oof = _oof(spark, base_dir)
    return oof.select(
        "id", "fold", "age", "gender", "inches", "color", "breed", "price", "predicted_price"
    )


def holdout_validate(spark: SparkSession, base_dir: str, test_fraction: float = 0.10) -> DataFrame:
    """Errors on the test split of the main model fitted on the train split."""
    preds = _holdout(spark, base_dir, test_fraction=test_fraction)
    return models.regression_metrics(preds).select(F.col("n_rows").alias("n_test"), *models.METRIC_COLUMNS[1:])


def backtest_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the main model on each quarter's listings, fitted on all earlier quarters only.

    ``bias`` is the mean of predicted less actual log price, so it is below 0 when prices have risen.
    """
    checkpoint_dir(spark)
    utc = F.to_utc_timestamp("scraped_at", F.current_timezone())
    quarter = F.concat(F.year(utc), F.lit("Q"), F.quarter(utc)).alias("quarter")
    rows = _training(spark, base_dir, ("scraped_at",)).select("*", quarter).drop("scraped_at").checkpoint()
    sizes = sorted(rows.groupBy("quarter").count().collect())  # four rows a year

    def scored(i: int) -> DataFrame:
        name = sizes[i]["quarter"]
        model = models.fit_cached(_store(spark), rows.filter(F.col("quarter") < name), "main", f"before-{name}")
        own = rows.filter(F.col("quarter") == name).withColumn("n_train", F.lit(sum(r["count"] for r in sizes[:i])).cast("long"))
        return models.predict_log(model, own)

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(scored, range(1, len(sizes))))
    none = rows.filter("false").selectExpr("*", "0L as n_train", "0D as log_prediction", "0D as predicted_price", "true as known_labels")
    preds = reduce(DataFrame.unionByName, parts, none).checkpoint()
    bias = preds.groupBy("quarter").agg(F.avg(F.col("log_prediction") - F.col("log_price")).alias("bias"))
    metrics = models.regression_metrics(preds, ["quarter", "n_train"]).withColumnRenamed("n_rows", "n_test")
    return metrics.join(bias, "quarter")


def refresh_price_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A model of up-to-date listings against the model of the stored batches, both on up-to-date listings held out.

    The better one, with its category codes, is saved under ``out_dir`` for :func:`promoted_model`.
    """
    checkpoint_dir(spark)
    t, out = _tables(spark, base_dir), out_dir or new_run_dir(spark, "refresh")
    with ThreadPoolExecutor(max_workers=1) as pool:  # one fit keeps few cores busy
        stored = pool.submit(_holdout_model, spark, base_dir)
        updated = _updated_listings(spark, base_dir, out).filter(listings.is_valid())
        rows = listings.trainable_rows(updated, t.vocab_terms, t.breed_group_map).checkpoint()
        train, test = (rows.filter(models.split_of(F.col("id")) == part) for part in ("train", "test"))
        refreshed = models.fit_cached(_store(spark), train, "main", "updated-train")
        old_rows, current = stored.result()
    fits = {"current": (current, old_rows.filter("split = 'train'")), "refreshed": (refreshed, train)}
    found = {}
    for name, (model, learned) in fits.items():
        found[name] = [learned.count(), *models.regression_metrics(models.predict_log(model, test)).first()]
    old, new = found["current"][-1], found["refreshed"][-1]
    best = "refreshed" if old is not None and new is not None and new > old else "current"
    path = f"{out}/promoted-{uuid.uuid4().hex}"
    fits[best][0].save(path)
    VersionedTable(spark, f"{out}/promoted").replace(spark.createDataFrame([(best, path)], "model string, path string"))
    columns = "model string, n_train long, n_test long, rmse double, median_abs_error double, median_rel_error double, r2_log double, promoted boolean"
    return spark.createDataFrame([(name, *values, name == best) for name, values in found.items()], columns)


def promoted_model(spark: SparkSession, out_dir: str) -> PipelineModel | None:
    """The model that the latest :func:`refresh_price_model` put to use under ``out_dir``, if any."""
    chosen = VersionedTable(spark, f"{out_dir}/promoted").current()
    return None if chosen is None else PipelineModel.load(chosen.first()["path"])


def residuals(spark: SparkSession, base_dir: str, mode: str = "in_sample") -> DataFrame:
    """Actual and predicted price per training listing with absolute and relative error."""
    if mode == "out_of_fold":
        preds = _oof(spark, base_dir)
    else:
        train, model = _full_model(spark, base_dir)
        preds = models.predict_log(model, train)
    q = fields.pow10("log_prediction")
    err = F.abs(q - F.col("price"))
    return preds.select(
        "id", "price", q.alias("predicted_price"), err.alias("abs_error"), F.try_divide(err, F.col("price")).alias("rel_error")
    )


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by total impurity reduction of the main model, also written as text."""
    _, model = _full_model(spark, base_dir)
    imp = models.tree_model(model).featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(models.FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranked = stats.rank_within(df, [], "importance", ascending=False, tiebreak=["feature"])
    out = f"{new_run_dir(spark, 'importance')}/feature_importance"
    ranked.select("feature", "importance").coalesce(1).write.mode("overwrite").option("header", "true").csv(out)
    return ranked.select("feature", "importance", F.col("rank").cast("int").alias("rank"))


def partial_dependence(spark: SparkSession, base_dir: str, max_points: int = 100) -> DataFrame:
    """Mean predicted log price as each of the two most important features is swept."""
    train, model = _full_model(spark, base_dir)
    imp = models.tree_model(model).featureImportances.toArray().tolist()
    order = sorted(range(len(models.FEATURES)), key=lambda i: (-imp[i], models.FEATURES[i]))[:2]
    prep = PipelineStages(model)
    codes = [models.code_col(f) for f in models.FEATURES]
    coded, labels = prep.codes(train).select(*codes), models.labels_of(model)
    parts = []
    for i in order:
        name, col = models.FEATURES[i], codes[i]
        # the code after the last label's stands for null, which is no value to sweep
        seen = coded.filter(F.col(col) < len(labels[name])) if name in labels else coded
        grid = F.array(*map(F.lit, _grid(seen, col, max_points)))
        # rows that agree in the other features are scored once and weigh as many
        others = coded.groupBy(*[c for c in codes if c != col]).agg(F.count("*").alias("rows"))
        scored = prep.predict(others.select("*", F.posexplode(grid).alias("point", col)))
        mean = F.sum(F.col("prediction") * F.col("rows")) / F.sum("rows")
        parts.append(
            scored.groupBy("point", col).agg(mean.alias("mean_log_price")).select(
                F.lit(name).alias("feature"), F.col("point").cast("int").alias("point"), F.col(col).alias("x"), "mean_log_price"
            )
        )
    return parts[0].unionByName(parts[1])


class PipelineStages:
    """The stages of a fitted price pipeline, applied in two steps (codes, then trees)."""

    def __init__(self, model):
        self.model = model

    def codes(self, df: DataFrame) -> DataFrame:
        enc, casts = self.model.stages[0], self.model.stages[1]
        return casts.transform(enc.transform(df))

    def predict(self, coded: DataFrame) -> DataFrame:
        assembler, trees = self.model.stages[2], self.model.stages[3]
        return trees.transform(assembler.transform(coded))


def _grid(coded: DataFrame, col: str, max_points: int) -> list[float]:
    distinct = coded.select(col).distinct()
    rows = lookups.bounded_rows(distinct, max_points)
    if rows is not None:
        return sorted(float(r[0]) for r in rows if r[0] is not None)
    pct = stats.exact_percentiles(coded, [], col, [0.05, 0.95], ["lo", "hi"]).first()
    lo, hi = pct["lo"], pct["hi"]
    step = (hi - lo) / (max_points - 1)
    return [lo + i * step for i in range(max_points - 1)] + [hi]


def model_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every training row before saving and after reloading the saved model."""
    train, model = _full_model(spark, base_dir)
    path = f"{new_run_dir(spark, 'round-trip')}/model"
    model.write().overwrite().save(path)
    before = models.predict_log(model, train, out="score_before").select("id", "score_before")
    # A new session re-reads the stored tables and loads codes and trees from storage only.
    fresh = spark.newSession()
    reloaded = JavaMLReader(PipelineModel).session(fresh).load(path)
    rows = _training(fresh, base_dir)
    after = models.predict_log(reloaded, rows, out="score_after", refuse_unseen=True).select("id", "score_after")
    return before.join(after, "id")


# ---------------------------------------------------------------- advice


def _distinct_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tables(spark, base_dir).valuation_requests.distinct()  # rows sharing a request_id are copies


def score_requests(model, requests: DataFrame, price: Column | None = None, usable: Column | None = None) -> DataFrame:
    """Advice columns for requests: scored, estimate, verdict and difference (unscorable rows kept).

    ``price`` is what the estimate is held against, the column ``price`` unless given.  Rows that are not ``usable``
    are not scored; unless given, that takes a known age.
    """
    pred = models.predict_log(model, requests)
    ready = F.coalesce(F.col("age").isNotNull() if usable is None else usable, F.lit(False))
    marked = pred.withColumn("scored", ready & F.col("inches").isNotNull() & F.col("known_labels"))
    out = marked.withColumn("estimate", F.when(F.col("scored"), F.col("predicted_price")))
    return out.withColumns(models.verdict_columns(F.col("estimate"), F.col("price") if price is None else price))


def value_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valuation request priced with the stored model, with a good-or-bad-deal verdict."""
    _, model = _full_model(spark, base_dir)
    scored = score_requests(model, _distinct_requests(spark, base_dir))
    return scored.select("request_id", "scored", "estimate", "verdict", "difference")


def what_if_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """23 scenarios per scored request as age, gender or height alone changes."""
    _, model = _full_model(spark, base_dir)
    scored = score_requests(model, _distinct_requests(spark, base_dir)).filter("scored")
    base = scored.select("request_id", "age", "gender", "inches", "breed", "color")
    scenarios = models.what_if_scenarios(base)
    pred = models.predict_log(model, scenarios)
    return pred.select("request_id", "axis", "age", "gender", "inches", fields.pow10("log_prediction").alias("estimate"))


def comparable_listings(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` priced listings most like each valuation request: same breed and gender, nearest in age and height.

    Years and inches count alike.  Requests without comparable listings give no rows.
    """
    requests = _distinct_requests(spark, base_dir)
    like = ["breed", "gender", "age", "inches"]
    found = neighbours.nearest_items(requests, _training(spark, base_dir).select(*like, "id", "price"), like[:2], like[2:], "id", k)
    near = requests.select("request_id", *like).join(found, like)
    return near.select("request_id", "rank", F.col("item.id").alias("id"), F.col("item.price").alias("price"), "distance")


def valuation_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """A price range around every estimate that holds four in five horses of the breed, and where the asking price lies.

    The range comes from how far prices of the breed lay from what models that never saw them predicted.
    """
    train = _stored_training(spark, base_dir)
    model, unseen = _model_and_oof(train, "main", _data_key(train))
    scored = score_requests(model, _distinct_requests(spark, base_dir)).select("request_id", "price", "estimate", F.when(F.col("scored"), F.col("breed")).alias("breed"))
    ratios = unseen.select("breed", (F.col("price") / fields.pow10("log_prediction")).alias("ratio"))
    ranged = scored.join(market.ratio_bounds(ratios, "breed"), "breed", "left")
    low, high = F.col("estimate") * F.col("low_ratio"), F.col("estimate") * F.col("high_ratio")
    placed = F.when(F.col("price") < low, "below").when(F.col("price") > high, "above").otherwise("within")
    return ranged.select(
        "request_id",
        "estimate",
        F.when(F.col("breed").isNotNull(), F.coalesce("n", F.lit(0))).cast("long").alias("n"),
        low.alias("low"),
        high.alias("high"),
        F.when(low.isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"), placed).alias("position"),
    )


def valuation_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All texts and price curves of the advice page, one row per scored request."""
    _, model = _full_model(spark, base_dir)
    scored = score_requests(model, _distinct_requests(spark, base_dir)).filter("scored")
    scenarios = models.what_if_scenarios(scored.select("request_id", "price", "age", "gender", "inches", "breed", "color"))
    return reports.advice_pages(models.predict_log(model, scenarios))


def value_new_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads that are in no listing batch yet, priced from their latest readable page, with a deal verdict."""
    t = _tables(spark, base_dir)
    _, model = _full_model(spark, base_dir)
    stored = t.raw_listings.select(F.col("id").alias("ad_id")).filter("ad_id is not null").distinct()
    fetched = pages.parsed_listings(t.ad_pages).join(stored, "ad_id", "left_anti")
    page = F.struct("page_id", "price", "age", "color", "breed", "breed_text", "gender", "height", "for_sale", "sold")
    latest = fetched.groupBy("ad_id").agg(F.max_by(page, F.struct("fetched_at", "page_id")).alias("page")).select("ad_id", "page.*")
    rows = listings.with_canonical_fields(latest, t.vocab_terms).select(
        "ad_id", "page_id", F.col("breed_canonical").alias("breed"), F.col("gender_canonical").alias("gender"), "color", "age", "inches",
        F.coalesce(F.col("for_sale") & ~F.col("sold"), F.lit(False)).alias("on_offer"), F.col("price").cast("long").alias("price"),
    )
    priced = score_requests(model, rows, F.when(F.col("price") > 0, F.col("price")), usable=F.col("age") >= 0)
    return priced.select(*rows.columns, "scored", "estimate", "verdict", "difference")


def fit_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fresh main model with codes fitted on training rows and requests together."""
    train = _stored_training(spark, base_dir)
    reqs = _distinct_requests(spark, base_dir).filter(
        F.col("age").isNotNull() & F.col("inches").isNotNull() & F.col("breed").isNotNull() & F.col("gender").isNotNull() & F.col("color").isNotNull()
    )
    both = train.select(*models.CATEGORICAL).unionByName(reqs.select(*models.CATEGORICAL))
    model = models.fit_price_model(train, models.preset_of("main"), encoder_rows=both)
    return models.predict_log(model, reqs, out="log_estimate").select("request_id", "log_estimate")


def _scored_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    _, model = _full_model(spark, base_dir)
    kept = listings.dedup_listings(t.raw_listings, [*listings.TRAINING_RAW_COLUMNS, "for_sale", "sold"])
    canon = listings.with_canonical_fields(kept, t.vocab_terms)
    rows = canon.select(
        "id", "price", "age", "inches", "color", "for_sale", "sold",
        F.col("gender_canonical").alias("gender"), F.col("breed_canonical").alias("breed"),
    )
    pred = models.predict_log(model, rows.filter("age is not null and inches is not null")).filter("known_labels")
    return pred.withColumnRenamed("predicted_price", "estimate").withColumns(models.verdict_columns(F.col("estimate"), F.col("price")))


def score_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deduplicated listing scored with the stored model, with its verdict."""
    return _scored_listings(spark, base_dir).select("id", "price", "estimate", "verdict", "difference")


def best_deals(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The listings on offer priced furthest below their estimated value."""
    scored = _scored_listings(spark, base_dir)
    on_offer = scored.filter(~F.coalesce(F.col("for_sale") == F.lit(False), F.lit(False)) & ~F.coalesce(F.col("sold"), F.lit(False)))
    saving = on_offer.select("id", "price", "estimate", (F.col("estimate") - F.col("price")).alias("saving"))
    # a distributed top-k; the window then numbers at most ``top`` rows
    top_rows = saving.orderBy(F.desc("saving"), "id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("saving"), "id")).cast("int")
    return top_rows.select(rank.alias("rank"), "id", "price", "estimate", "saving")


# ---------------------------------------------------------------- model reports


def breed_baseline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of pricing each listing by its breed's mean log price."""
    return reports.breed_baseline(_training(spark, base_dir))


def _oof_readable(spark: SparkSession, base_dir: str) -> DataFrame:
    return _oof(spark, base_dir).withColumn("predicted_price", fields.pow10("log_prediction"))


def error_by_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median relative out-of-fold error for every value of every feature, worst first."""
    return reports.error_by_feature(_oof_readable(spark, base_dir))


def calibration_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted-on-actual regression for cross-validated and held-out predictions."""
    cv = _oof_readable(spark, base_dir).select(F.lit("cv").alias("prediction_set"), "price", "predicted_price")
    test = _holdout(spark, base_dir).select(
        F.lit("test").alias("prediction_set"), "price", fields.pow10("log_prediction").alias("predicted_price")
    )
    return reports.calibration(cv.unionByName(test))


def predicted_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned counts of cross-validated predicted against actual prices on log axes."""
    return reports.predicted_vs_actual(_oof_readable(spark, base_dir))


# ---------------------------------------------------------------- text


def _term_weights(texts: DataFrame, vocab: DataFrame, k: int) -> DataFrame:
    """``id, term, weight`` of rows ``(id, description_lower)``."""
    return features.weigh_terms(texts, features.learn_rarity(texts, vocab, k=k)).select("id", "term", "weight")


def tfidf_weights(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Sublinear TF-IDF of the most frequent description terms per training listing."""
    train = _training(spark, base_dir, ("description",))
    texts = train.select("id", fields.description_lower("description").alias("description_lower"))
    return _term_weights(texts, _tables(spark, base_dir).vocab_terms, k)


def holdout_text_weights(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """TF-IDF weights of held-out listings, with the terms and their rarity learned from training listings only."""
    rows = _training(spark, base_dir, ("description",)).select(
        "id", models.split_of(F.col("id")).alias("split"), fields.description_lower("description").alias("description_lower")
    )
    rarity = features.learn_rarity(rows.filter("split = 'train'"), _tables(spark, base_dir).vocab_terms, k=k)
    return features.weigh_terms(rows.filter("split = 'test'"), rarity)


def text_price_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Description terms most associated with half-decade price bands (chi-squared on TF-IDF)."""
    checkpoint_dir(spark)
    train = _training(spark, base_dir, ("description",))
    # Stored once, since terms, their rarity, their weights and the price bands each read it.
    rows = train.select("id", "log_price", fields.description_lower("description").alias("description_lower")).checkpoint()
    weights = _term_weights(rows.select("id", "description_lower"), _tables(spark, base_dir).vocab_terms, 20)
    return features.chi2_terms(weights, rows, "id", "log_price", k)


# ---------------------------------------------------------------- summaries


def _dedup_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    kept = listings.dedup_listings(t.raw_listings, ["breed", "breed_text", "gender", "color", "price"])
    canon = lookups.canonical_breed(kept, t.vocab_terms)
    return lookups.canonical_gender(canon, t.vocab_terms)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per canonical breed, largest first."""
    return reports.category_counts(_dedup_canonical(spark, base_dir))


def category_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour, gender and breed values seen against their vocabularies."""
    return reports.category_domain(_dedup_canonical(spark, base_dir), _tables(spark, base_dir).vocab_terms)


def price_by_breed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, minimum, median, mean and maximum asking price per breed of the training population."""
    return reports.price_by_breed(_training(spark, base_dir))


def pair_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned joint counts of numeric feature pairs and histograms, per gender."""
    return reports.pair_summary(_training(spark, base_dir))


def density_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel densities of age, height and log price per gender."""
    return reports.density_by_group(_training(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles of price per breed and source over deduplicated valid listings."""
    rows = _dedup_canonical(spark, base_dir)
    return reports.approx_price_quantiles(rows)


def stored_model(spark: SparkSession, base_dir: str):
    """The main model of the training population, fitted once and then loaded from the store."""
    return _full_model(spark, base_dir)[1]


# ---------------------------------------------------------------- further reports


def retry_failed_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad ids logged in reject ledgers that never reached a stored listing, for the page fetcher.

    One row per (source, ad id): the first ledger batch naming it and how many
    ledger lines name it.  Ids stored in any listing batch (under any source)
    were fetched since and are left out.
    """
    t = _tables(spark, base_dir)
    ledger = read_reject_ledger(spark, base_dir).filter(F.col("kind") == "id")
    failed = ledger.groupBy("source", "ad_id").agg(
        F.min("batch").alias("first_batch"), F.count("*").alias("ledger_lines")
    )
    stored = t.raw_listings.select(F.col("id").alias("ad_id")).filter(F.col("ad_id").isNotNull()).distinct()
    return failed.join(stored, "ad_id", "left_anti").select("source", "ad_id", "first_batch", "ledger_lines")


def monthly_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated listings and their exact median asking price per scrape month and breed group."""
    t = _tables(spark, base_dir)
    kept = listings.dedup_listings(t.raw_listings, ["breed", "breed_text", "price", "scraped_at"])
    grouped = lookups.breed_group(lookups.canonical_breed(kept, t.vocab_terms), t.breed_group_map)
    monthly = grouped.select(F.trunc(F.to_date("scraped_at"), "month").alias("month"), "breed_group", "price")
    summary = stats.whole_number_summary(monthly, ["month", "breed_group"], "price")
    return summary.select("month", "breed_group", F.col("n").alias("listings"), F.col("median").alias("median_price"))


def ad_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad's asking price and sale status through all stored batches and page fetches, one row per unchanged period."""
    t = _tables(spark, base_dir)
    stored = listings.distinct_listings(t.raw_listings, ["id", "scraped_at", "price", "sold"])
    seen = market.observations(stored, pages.parsed_listings(t.ad_pages), ["price", "sold"])
    known = F.when(F.col("price") > 0, F.col("price")).cast("long").alias("price")
    return market.price_periods(seen.select("ad_id", "seen.*", known, "sold"))


def _updated_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per ad with all raw listing fields, as stored by :func:`update_listings`."""
    t = _tables(spark, base_dir)
    fetched = pages.parsed_listings(t.ad_pages).withColumns({"batch": F.lit(None).cast("int"), "row_no": F.lit(None).cast("long")})
    rows = market.latest_observations(market.observations(t.raw_listings, fetched, ["source", "batch", "row_no", *pages.LISTING_FIELDS]))
    page = F.when(F.col("seen.from_page"), F.col("seen.number")).alias("page_id")
    table = VersionedTable(spark, f"{out_dir or new_run_dir(spark, 'listings')}/listings")
    return table.replace(rows.select(F.col("ad_id").alias("id"), F.col("seen.at").alias("scraped_at"), page, *[c for c in rows.columns if c not in ("ad_id", "seen")]))


def update_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every ad once, as it was last seen in a stored batch or on a fetched page; also stored with all raw fields.

    Under ``out_dir`` each run replaces the listings of the run before at once (see
    :class:`steedval.sources.stores.VersionedTable`).  The stored batches stay as they are.
    """
    rows = listings.with_canonical_fields(_updated_listings(spark, base_dir, out_dir), _tables(spark, base_dir).vocab_terms)
    return rows.select(
        F.col("id").alias("ad_id"), F.col("scraped_at").alias("observed_at"), "page_id", F.col("breed_canonical").alias("breed"),
        F.col("gender_canonical").alias("gender"), "color", "age", "inches", F.col("price").cast("long").alias("price"), "sold",
    )


def time_to_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many horses of each breed group are still unsold after so many days; ads not yet sold are taken into account."""
    t = _tables(spark, base_dir)
    seen = market.observations(t.raw_listings, pages.parsed_listings(t.ad_pages), ["sold", "breed", "breed_text"])
    times = lookups.canonical_breed(market.days_on_market(seen), t.vocab_terms)
    return market.unsold_shares(lookups.breed_group(times, t.breed_group_map), "breed_group")


def term_premiums(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more or less horses of the same breed cost when their ad names a skill or keyword."""
    t = _tables(spark, base_dir)
    rows = market.excess_over_breed(_training(spark, base_dir, ("skills", "description")))
    skills = features.skill_flags(rows, t.vocab_terms, ["excess"]).select(F.lit("skill").alias("kind"), F.col("skill").alias("term"), "flag", "excess")
    words = features.keyword_flags(rows, t.vocab_terms, ["excess"]).select(F.lit("keyword").alias("kind"), F.col("keyword").alias("term"), "flag", "excess")
    terms = t.vocab_terms.filter(F.col("kind").isin("skill", "keyword")).select("kind", "term").distinct()
    return market.term_premiums(skills.unionByName(words), terms)
