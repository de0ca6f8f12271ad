"""Listing batches as CSV files in the old and new column layouts.

Both layouts start with an unnamed column holding the ad id.  The old one
lacks ``breed_text``, ``gender``, ``description``, ``for_sale`` and
``for_lease``.  Reading files of both layouts in one CSV scan would align
columns by position and put values in the wrong columns, so files are first
grouped by their header line, each group is read with its own declared
schema, and the groups are appended by column name.  Skills are stored as a
bracketed list of quoted strings (JSON), so commas, quotes and newlines in
entries survive.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steedval.operators.listings import union_listings
from steedval.sources.tables import RAW_LISTINGS

#: Files whose headers are read at the same time.
OPENED = 32
ID_COLUMN = "_c0"
OLD_ONLY_MISSING = ("breed_text", "gender", "description", "for_sale", "for_lease")
NEW_LAYOUT = [f.name for f in RAW_LISTINGS.fields if f.name != "id"]
OLD_LAYOUT = [c for c in NEW_LAYOUT if c not in OLD_ONLY_MISSING]
LAYOUTS = {"old": OLD_LAYOUT, "new": NEW_LAYOUT}

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_line(columns: list[str]) -> str:
    return ",".join(["", *columns])


def _csv_schema(columns: list[str]) -> T.StructType:
    types = {f.name: f.dataType for f in RAW_LISTINGS.fields}
    fields = [T.StructField(ID_COLUMN, T.LongType())]
    for c in columns:
        dt = T.StringType() if c == "skills" else types[c]
        fields.append(T.StructField(c, dt))
    return T.StructType(fields)


def to_layout(df: DataFrame, layout: str) -> DataFrame:
    """Project listings onto a layout: the unnamed id column first, skills as JSON text."""
    cols = LAYOUTS[layout]
    out = [F.col("id").alias(ID_COLUMN)]
    for c in cols:
        out.append(F.to_json("skills").alias("skills") if c == "skills" else F.col(c))
    return df.select(*out)


def write_layout(df: DataFrame, path: str, layout: str) -> None:
    """Write listings as CSV in one layout; the id column's header is empty."""
    projected = to_layout(df, layout)
    # The header of the id column is blank, as in the stored batches.
    renamed = projected.withColumnRenamed(ID_COLUMN, " ")
    renamed.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_by_layout(df: DataFrame, path: str) -> None:
    """Rows without ``breed_text`` go to old-layout files, the rest to new-layout files."""
    write_layout(df.filter(F.col("breed_text").isNull()), f"{path}/old", "old")
    write_layout(df.filter(F.col("breed_text").isNotNull()), f"{path}/new", "new")


def files_by_layout(spark: SparkSession, pattern: str) -> dict[str, list[str]]:
    """Group CSV files by their header line; of each file only as many bytes are read as the longest header has."""
    # The id column's name is blank: written as nothing, a space or a quoted empty name.
    layouts = {(prefix + header_line(cols)).encode(): name for name, cols in LAYOUTS.items() for prefix in ("", " ", '""', '" "')}
    longest, hadoop = max(map(len, layouts)) + 1, spark._jsc.hadoopConfiguration()

    def layout(file: str) -> str | None:
        path = spark._jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(hadoop).open(path)
        try:
            return layouts.get(bytes(stream.readNBytes(longest)).splitlines()[0])
        finally:
            stream.close()

    files = [r["path"] for r in spark.read.format("binaryFile").load(pattern).filter("length > 0").select("path").collect()]
    out: dict[str, list[str]] = {name: [] for name in LAYOUTS}
    with ThreadPoolExecutor(OPENED) as pool:
        for file, name in zip(files, pool.map(layout, files)):
            if name is not None:
                out[name].append(file)
    return out


def read_listing_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Load CSV batches of both layouts by column name into the raw listing schema."""
    groups = files_by_layout(spark, pattern)
    parts = []
    for name, files in groups.items():
        if not files:
            continue
        schema = _csv_schema(LAYOUTS[name])
        df = spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "true").csv(sorted(files))
        parts.append(df)
    if not parts:
        return spark.createDataFrame([], RAW_LISTINGS)
    out = union_listings(*parts)
    out = out.withColumn("skills", F.from_json("skills", T.ArrayType(T.StringType())))
    out = out.withColumnRenamed(ID_COLUMN, "id")
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_LISTINGS.fields])
