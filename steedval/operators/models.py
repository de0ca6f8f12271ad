"""Price models: presets, category codes, fitting, the model store, splits,
cross-validation, metrics and scoring.

A fitted model is one ``PipelineModel``: a string indexer whose labels are
the category codes (code-point order), a projection that casts codes to
plain numbers (so trees treat them as ordered values, not as nominal
categories), a vector assembler and the tree ensemble.  Saving and loading
the pipeline keeps codes and trees together.

Boosted trees are fitted by :mod:`steedval.operators.boosting`, forests by
Spark.  The :class:`ModelStore` keeps each fit under a key made of the preset, the
training subset and a content hash of the training rows; every job that
needs the same fit loads it instead of refitting.  Cross-validation folds
are fitted concurrently from driver threads, as ``CrossValidator`` does.
"""

from __future__ import annotations

import hashlib
import json
import math
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steedval.functions import fields
from steedval.operators import stats
from steedval.operators.boosting import fit_boosted, predictions
from steedval.operators.features import category_codes, labels_by_column
from steedval.session import checkpoint_dir, work_dir
from steedval.sources.stores import stored_rows

FEATURES = ("age", "gender", "inches", "color", "breed")
CATEGORICAL = ("gender", "color", "breed")
CANONICAL_GENDERS = ("Gelding", "Mare", "Stallion")


def code_col(name: str) -> str:
    return f"{name}_code" if name in CATEGORICAL else name


@dataclass(frozen=True)
class Preset:
    """A model preset: the estimator, its parameters and the label it is fitted on."""

    name: str
    kind: str  # "gbt" or "forest"
    params: dict = field(default_factory=dict)
    label: str = "log_price"  # "log_price", or "price" for a model of dollars
    features: tuple[str, ...] = FEATURES  # further ones are numeric columns

    def key(self) -> str:
        settings = json.dumps([self.kind, self.params, self.label, self.features], sort_keys=True)
        return f"{self.name}-{hashlib.sha1(settings.encode()).hexdigest()[:8]}"


# Spark's squared-error boosting fits trees to twice the residual, so its
# step size is half the usual learning rate (rate 0.1 is stepSize 0.05).
PRESETS: dict[str, Preset] = {
    "main": Preset("main", "gbt", {"maxIter": 1000, "maxDepth": 2, "minInstancesPerNode": 2, "stepSize": 0.05}),
    "exploratory": Preset(
        "exploratory",
        "gbt",
        {"maxIter": 500, "maxDepth": 6, "minInstancesPerNode": 13, "stepSize": 0.01, "subsamplingRate": 0.7},
        label="price",
    ),
    "defaults": Preset("defaults", "gbt", {"maxIter": 100, "maxDepth": 3, "stepSize": 0.05}),
    "forest": Preset(
        "forest",
        "forest",
        {"numTrees": 1000, "maxDepth": 2, "minInstancesPerNode": 2, "featureSubsetStrategy": "all", "bootstrap": True},
    ),
}

MAX_BINS = 256
CHECKPOINT_INTERVAL = 10


def preset_of(p: str | Preset) -> Preset:
    return PRESETS[p] if isinstance(p, str) else p


def regressor(preset: Preset, seed: int = 1):
    common = {"featuresCol": "features", "labelCol": preset.label, "maxBins": MAX_BINS, "seed": seed}
    if preset.kind == "gbt":
        return GBTRegressor(lossType="squared", checkpointInterval=CHECKPOINT_INTERVAL, **common, **preset.params)
    if preset.kind == "forest":
        return RandomForestRegressor(**common, **preset.params)
    raise ValueError(f"unknown model kind {preset.kind!r}")


# ---------------------------------------------------------------- encoding


def fit_encoder(rows: DataFrame, columns: Sequence[str] = CATEGORICAL) -> StringIndexerModel:
    """Indexer whose codes are the ranks of each column's sorted distinct values.

    Nulls and labels unseen at fitting map to one extra code (``n``).
    """
    cols = list(columns)
    labels = labels_by_column(category_codes(rows, cols), cols)
    return StringIndexerModel.from_arrays_of_labels(
        [labels[c] for c in cols],
        inputCols=cols,
        outputCols=[f"{c}_idx" for c in cols],
        handleInvalid="keep",
    )


def _casts(columns: Sequence[str] = CATEGORICAL) -> SQLTransformer:
    # A cast drops the indexer's nominal metadata, so codes act as ordered numbers.
    casts = ", ".join(f"CAST({c}_idx AS DOUBLE) AS {c}_code" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[code_col(f) for f in features], outputCol="features", handleInvalid="keep")


def feature_pipeline(encoder: StringIndexerModel, features: Sequence[str] = FEATURES) -> PipelineModel:
    return PipelineModel(stages=[encoder, _casts(), _assembler(features)])


def fit_price_model(rows: DataFrame, preset: str | Preset = "main", seed: int = 1, encoder_rows: DataFrame | None = None) -> PipelineModel:
    """Fit codes (on ``encoder_rows``, default the training rows) and the preset's trees."""
    p = preset_of(preset)
    checkpoint_dir(rows.sparkSession)  # boosting checkpoints its state every few trees
    # Codes, bins and trees each read the rows, so what leads to them is computed once.
    kept = rows.select(*dict.fromkeys([*CATEGORICAL, *p.features, p.label])).persist()
    coded = [code_col(f) for f in p.features]
    try:
        learned = sized_for_fit(kept)
        encoder = fit_encoder(encoder_rows if encoder_rows is not None else learned)
        prep = feature_pipeline(encoder, p.features)
        data = prep.transform(learned.filter(F.col(p.label).isNotNull())).select("features", *coded, p.label).persist()
        try:
            trees = regressor(p, seed)
            fitted = fit_boosted(data, coded, p.label, trees) if p.kind == "gbt" else trees.fit(sized_for_fit(data))
        finally:
            data.unpersist()
    finally:
        kept.unpersist()
    return PipelineModel(stages=[*prep.stages, fitted])


# Rows of (features, label) per partition when fitting: about 25 MB of vectors.
ROWS_PER_FIT_PARTITION = 250_000


def sized_for_fit(data: DataFrame) -> DataFrame:
    """The fit input cut into partitions sized by its row count.

    A fit takes many passes over its rows, so the number of partitions
    sets the task count of all its jobs: too many tiny tasks
    (a cached relation keeps the shuffle's 200 partitions) cost more than the
    data.  ``data`` should be cached; counting it materialises the cache.
    """
    target = max(1, math.ceil(data.count() / ROWS_PER_FIT_PARTITION))
    current = data.rdd.getNumPartitions()
    if current > target:
        return data.coalesce(target)
    if current < target:
        return data.repartition(target)
    return data


def encoder_of(model: PipelineModel) -> StringIndexerModel:
    return model.stages[0]


def labels_of(model: PipelineModel) -> dict[str, list[str]]:
    enc = encoder_of(model)
    return dict(zip(enc.getInputCols(), [list(x) for x in enc.labelsArray]))


def tree_model(model: PipelineModel):
    return model.stages[-1]


def _codes_known(model: PipelineModel, column: str) -> Column:
    # Nulls and values unseen at fitting share the code after the last label's.
    return F.col(f"{column}_idx") < len(labels_of(model)[column])


def predict_log(
    model: PipelineModel, df: DataFrame, preset: str | Preset = "main", out: str = "log_prediction", refuse_unseen: bool = False
) -> DataFrame:
    """Add the predicted log10 price, ``predicted_price`` in dollars, and ``known_labels``.

    ``known_labels`` is true when every categorical value is non-null and was coded at fitting.  Models of dollars give
    their own prediction as price, and log10 of at least one dollar.  With ``refuse_unseen`` a non-null value without
    a code is an error.
    """
    p = preset_of(preset)
    looked_up = predictions(tree_model(model), [code_col(f) for f in p.features])
    scored = model.transform(df) if looked_up is None else PipelineModel(stages=model.stages[:-1]).transform(df).withColumn("prediction", looked_up)
    pred = F.col("prediction")
    value, dollars = (F.log10(F.greatest(pred, F.lit(1.0))), pred) if p.label == "price" else (pred, fields.pow10(pred))
    known = reduce(and_, (_codes_known(model, c) for c in CATEGORICAL))
    if refuse_unseen:
        for c in CATEGORICAL:
            error = F.raise_error(F.concat(F.lit(f"unseen {c}: "), F.col(c))).cast("double")
            value = F.when(F.col(c).isNotNull() & ~_codes_known(model, c), error).otherwise(value)
    drop = ["features", "prediction", *[f"{c}_idx" for c in CATEGORICAL], *[f"{c}_code" for c in CATEGORICAL]]
    added = scored.withColumns({out: value, "predicted_price": dollars, "known_labels": known})
    return added.drop(*[c for c in drop if c not in df.columns])


# ---------------------------------------------------------------- model store


def fingerprint(df: DataFrame, columns: Sequence[str]) -> str:
    """Order-independent content hash of the given columns (one aggregate pass)."""
    return content_of(df, columns)[0]


def content_of(df: DataFrame, columns: Sequence[str]) -> tuple[str, int]:
    """The content hash of the given columns, and the number of rows."""
    h = F.xxhash64(*[F.col(c) for c in columns])
    row = df.select(
        F.count("*").alias("n"),
        F.sum(F.pmod(h, F.lit(2147483647))).alias("s"),
        F.bit_xor(h).alias("x"),
    ).first()
    return hashlib.sha1(f"{row['n']}:{row['s']}:{row['x']}".encode()).hexdigest()[:16], row["n"]


FITS = "preset string, subset string, training_hash string, n_rows long, fitted_at timestamp"
#: Gives what a fit was trained on: preset, subset, content hash and number of the training rows.
FitNote = Callable[[], tuple[str, str, str, int]]


class ModelStore:
    """Fitted pipelines kept under a folder, loaded instead of refitted."""

    _memo: dict[str, PipelineModel] = {}
    _locks: dict[str, threading.Lock] = {}
    _guard = threading.Lock()

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> ModelStore:
        return cls(f"{work_dir(spark)}/models")

    def path(self, key: str) -> str:
        return f"{self.root}/{key}"

    def _lock(self, key: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(key, threading.Lock())

    def get_or_fit(self, spark: SparkSession, key: str, fit: Callable[[], PipelineModel], note: FitNote, refit: bool = False) -> PipelineModel:
        """The fit stored under ``key``, or a new one, which is stored and then noted.

        A fit counts as stored once its note is.  One without a note, such as a partly written one, is replaced; one
        with a note that can't be read is an error, so a fault of the storage doesn't lead to a long new fit.
        """
        path = self.path(key)
        with self._lock(path):
            if path in self._memo and not refit:
                return self._memo[path]
            noted = f"{self.root}/fits/fit={key}"
            if not refit and stored_rows(spark, noted, FITS) is not None:
                model = PipelineModel.load(path)
            else:
                model = fit()
                model.write().overwrite().save(path)
                row = spark.createDataFrame([note()], "preset string, subset string, training_hash string, n_rows long")
                row.withColumn("fitted_at", F.current_timestamp()).write.mode("overwrite").parquet(noted)
            self._memo[path] = model
            return model

    def fits(self, spark: SparkSession) -> DataFrame:
        """The latest fit per preset, subset and training rows, as noted."""
        rows = stored_rows(spark, f"{self.root}/fits", FITS)
        rows = spark.createDataFrame([], FITS) if rows is None else rows
        return rows.groupBy("preset", "subset", "training_hash").agg(F.max("n_rows").alias("n_rows"), F.max("fitted_at").alias("fitted_at"))

    def load(self, key: str) -> PipelineModel:
        path = self.path(key)
        if path not in self._memo:
            self._memo[path] = PipelineModel.load(path)
        return self._memo[path]


TRAIN_HASH_COLUMNS = ("id", "age", "gender", "inches", "color", "breed", "price", "log_price")


def training_columns(preset: Preset) -> list[str]:
    """The columns whose content decides whether a fit of ``preset`` is up to date."""
    return [*TRAIN_HASH_COLUMNS, *(f for f in preset.features if f not in FEATURES)]


def fit_cached(
    store: ModelStore,
    rows: DataFrame,
    preset: str | Preset = "main",
    subset: str = "all",
    seed: int = 1,
    encoder_rows: DataFrame | None = None,
    data_key: str | None = None,
    refit: bool = False,
) -> PipelineModel:
    """Fit once per (preset, subset, training data); later calls load the stored fit.

    ``data_key`` names the training data by content; without it the rows are
    hashed here.  ``refit`` trains anew and replaces a stored fit.
    """
    p = preset_of(preset)
    fp = data_key or fingerprint(rows, training_columns(p))
    if encoder_rows is not None and data_key is None:
        fp += "-" + fingerprint(encoder_rows, CATEGORICAL)
    key = f"{p.key()}-{subset}-s{seed}-{fp}"

    return store.get_or_fit(
        rows.sparkSession,
        key,
        lambda: fit_price_model(rows, p, seed, encoder_rows),
        lambda: (p.name, subset, *content_of(rows, training_columns(p))),
        refit,
    )


# ---------------------------------------------------------------- splits and folds


def unit_hash(key: Column, salt: str) -> Column:
    """A uniform number in [0, 1) from the first 8 hex digits of md5(salt:key)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0


def split_of(key: Column, test_fraction: float = 0.10, seed: int = 1) -> Column:
    """'test' when the id's seeded hash falls below the fraction, else 'train'."""
    return F.when(unit_hash(key, f"split{seed}") < test_fraction, "test").otherwise("train")


def train_test_split(rows: DataFrame, test_fraction: float = 0.10, seed: int = 1, key: str = "id") -> DataFrame:
    """``(id, split)``; depends only on the id and the seed, so partitioning,
    reruns and added rows never move an id."""
    return rows.select(key, split_of(F.col(key), test_fraction, seed).alias("split"))


# Rows that one window task numbers, about.
ROWS_PER_BUCKET = 100_000


def dense_positions(rows: DataFrame, key: str, salt: str) -> DataFrame:
    """``(key, position)``: a bijection onto 0..n-1 ordered by a salted hash.

    Rows are spread over hash buckets, whose number grows with the rows; each
    bucket numbers its rows with a window, and bucket sizes give the offsets.
    """
    buckets = -(-rows.count() // ROWS_PER_BUCKET) or 1
    h = unit_hash(F.col(key), salt)
    keyed = rows.select(key, h.alias("__h"), F.pmod(F.floor(h * buckets), F.lit(buckets)).cast("int").alias("__b"))
    local = keyed.withColumn("__r", F.row_number().over(Window.partitionBy("__b").orderBy("__h", key)) - 1)
    sizes = keyed.groupBy("__b").count()
    offsets = sizes.withColumn(
        "__off", F.sum("count").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__b", F.coalesce("__off", F.lit(0)).alias("__off"))
    return local.join(offsets, "__b").select(key, (F.col("__off") + F.col("__r")).alias("position"))


def assign_folds(train_ids: DataFrame, k: int = 3, key: str = "id", salt: str = "fold") -> DataFrame:
    """``(id, fold)``: fold sizes differ by at most one, larger folds first."""
    pos = dense_positions(train_ids.select(key).distinct(), key, salt)
    return pos.select(key, F.pmod(F.col("position"), F.lit(k)).cast("int").alias("fold"))


# ---------------------------------------------------------------- cross-validation


def fit_folds(
    store: ModelStore, rows: DataFrame, k: int, preset: str | Preset = "main", seed: int = 1, data_key: str | None = None
) -> list[PipelineModel]:
    """Fit one model per fold on the other folds, concurrently; cache ``rows`` to read them once."""
    p = preset_of(preset)

    def fit_one(i: int) -> PipelineModel:
        return fit_cached(store, rows.filter(F.col("fold") != i), p, subset=f"cv{k}f{i}", seed=seed, data_key=data_key)

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(fit_one, range(k)))


def out_of_fold(
    store: ModelStore, rows: DataFrame, k: int = 3, preset: str | Preset = "main", seed: int = 1, data_key: str | None = None
) -> DataFrame:
    """Each row scored by the model of the folds it was not in (``log_prediction``)."""
    models = fit_folds(store, rows, k, preset, seed, data_key)
    parts = [predict_log(m, rows.filter(F.col("fold") == i), preset) for i, m in enumerate(models)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- metrics

METRIC_COLUMNS = ["n_rows", "rmse", "median_abs_error", "median_rel_error", "r2_log"]


def regression_metrics(
    preds: DataFrame,
    groups: Sequence[str] = (),
    price: str = "price",
    log_label: str = "log_price",
    log_pred: str = "log_prediction",
) -> DataFrame:
    """Errors in dollars (RMSE, median absolute and relative) and R² in log space, per group.

    Dollars are taken from ``predicted_price`` where the table has it, else from the log prediction.
    """
    groups = list(groups)
    q = F.col("predicted_price") if "predicted_price" in preds.columns else fields.pow10(log_pred)
    base = preds.select(
        *groups,
        F.col(price).cast("double").alias("__p"),
        q.alias("__q"),
        F.col(log_label).alias("__y"),
        F.col(log_pred).alias("__f"),
    ).withColumns(
        {"__e": F.abs(F.col("__q") - F.col("__p")), "__rel": F.try_divide(F.abs(F.col("__q") - F.col("__p")), F.col("__p"))}
    )
    sums = base.groupBy(*groups).agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("__q") - F.col("__p"), 2))).alias("rmse"),
        (1 - F.try_divide(F.sum(F.pow(F.col("__y") - F.col("__f"), 2)), F.var_pop("__y") * F.count("*"))).alias("r2_log"),
    )
    stacked = base.select(
        *groups,
        F.explode(F.array(F.struct(F.lit("abs").alias("m"), F.col("__e").alias("v")), F.struct(F.lit("rel").alias("m"), F.col("__rel").alias("v")))).alias("mv"),
    ).select(*groups, "mv.*")
    med = stats.exact_percentiles(stacked, [*groups, "m"], "v", [0.5], ["med"])
    wide = med.groupBy(*groups).agg(
        F.max(F.when(F.col("m") == "abs", F.col("med"))).alias("median_abs_error"),
        F.max(F.when(F.col("m") == "rel", F.col("med"))).alias("median_rel_error"),
    )
    if groups:
        out = sums.join(wide, groups)
    else:
        out = sums.withColumn("__k", F.lit(0)).join(wide.withColumn("__k", F.lit(0)), "__k").drop("__k")
    return out.select(*groups, *METRIC_COLUMNS)


def with_mean_row(per_fold: DataFrame, label_col: str = "fold") -> DataFrame:
    """Fold rows plus a 'mean' row: unweighted mean of each metric, summed row count."""
    fold_rows = per_fold.select(F.col(label_col).cast("string").alias(label_col), *METRIC_COLUMNS)
    mean = per_fold.agg(
        F.lit("mean").alias(label_col),
        F.sum("n_rows").alias("n_rows"),
        *[F.avg(c).alias(c) for c in METRIC_COLUMNS[1:]],
    )
    return fold_rows.unionByName(mean)


# ---------------------------------------------------------------- advice


def verdict_columns(estimate: Column, price: Column) -> dict[str, Column]:
    """Good deal when the estimate is at least the asking price; the gap in whole dollars."""
    ok = estimate.isNotNull() & price.isNotNull()
    return {
        "verdict": F.when(ok, F.when(estimate >= price, "good").otherwise("bad")),
        "difference": F.when(ok, F.floor(F.abs(estimate - price)).cast("long")),
    }


def what_if_scenarios(df: DataFrame, genders: Sequence[str] = CANONICAL_GENDERS) -> DataFrame:
    """23 rows per input row: the base, ages 1..19 by 2, each gender, inches ±8 by 2."""
    base_inches = F.floor("inches").cast("double")

    def scenario(axis: str, age: Column, gender: Column, inches: Column) -> Column:
        return F.struct(
            F.lit(axis).alias("axis"),
            age.cast("double").alias("s_age"),
            gender.alias("s_gender"),
            inches.cast("double").alias("s_inches"),
        )

    rows = [scenario("base", F.col("age"), F.col("gender"), F.col("inches"))]
    rows += [scenario("age", F.lit(float(a)), F.col("gender"), F.col("inches")) for a in range(1, 20, 2)]
    rows += [scenario("gender", F.col("age"), F.lit(g), F.col("inches")) for g in genders]
    rows += [scenario("inches", F.col("age"), F.col("gender"), base_inches + d) for d in range(-8, 9, 2)]
    exploded = df.select("*", F.inline(F.array(*rows)))
    return exploded.drop("age", "gender", "inches").withColumnsRenamed(
        {"s_age": "age", "s_gender": "gender", "s_inches": "inches"}
    )
