"""File sources and sinks.

State, warehouse and train/test sets are Parquet; raw state may also be a
headed CSV; reports (change sets, run lists, candidates, decisions) are
JSON Lines, one row per id or run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from autolot.schemas import LISTING_SCHEMA
from autolot.workspace import Journal, attempt_dir, path_exists


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table (warehouse, train or test set, state)."""
    return spark.read.parquet(path)


def changed_files(spark: SparkSession, path: str, known: dict[str, str]) -> dict[str, str]:
    """Files of a Parquet table that aren't in ``known``, or have another size or time of change.

    Returns and takes a mapping of files to a mark made of both.  A missing table has no files.
    """
    if not path_exists(spark, path):
        return {}
    about = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    marks = {r[0]: f"{r[1]} {r[2].timestamp()}" for r in about.collect()}
    return {file: mark for file, mark in marks.items() if known.get(file) != mark}


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; absent ones are NULL."""
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _typed_from_text(c: Column, dtype) -> Column:
    """Cast CSV text to ``dtype``; integers written as '2019.0' still read."""
    if isinstance(dtype, StringType):
        return c
    name = dtype.simpleString()
    if name in ("bigint", "int", "smallint", "tinyint"):
        return c.try_cast("decimal(38,6)").try_cast(name)
    return c.try_cast(name)


def read_state(spark: SparkSession, path: str, schema: StructType = LISTING_SCHEMA) -> DataFrame:
    """Load the prior listing state.

    Parquet, or for a path ending in ``.csv`` what ``write_raw_csv`` wrote; a missing path is
    an empty state with the listing columns.  Any other failure (a corrupt file, a schema
    clash) raises, so a bad read never turns into an empty history that
    the next save would write over the old one.
    """
    if not path_exists(spark, path):
        return _empty(spark, schema)
    if path.rstrip("/").lower().endswith(".csv"):
        return read_raw(spark, path, schema, escaped=True)
    return _conform(spark.read.parquet(path), schema)


def _escaped(c: Column) -> Column:
    """Text of one line that tells NULL (``\\N``), '' and every other text apart."""
    text = c.cast("string")
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return F.coalesce(text, F.lit("\\N"))


def _unescaped(c: Column) -> Column:
    def lines(part: Column) -> Column:
        for written, plain in (("\\n", "\n"), ("\\r", "\r"), ("\\0", "\0")):
            part = F.replace(part, F.lit(written), F.lit(plain))
        return part

    text = F.array_join(F.transform(F.split(c, r"\\\\"), lines), "\\")
    return F.when(F.contains(c, F.lit("\\")), text).otherwise(c)


def read_raw(spark: SparkSession, path: str, schema: StructType = LISTING_SCHEMA, escaped: bool = False) -> DataFrame:
    """Load raw listings from headed CSV (multi-line, quoted) with declared types.

    Columns are matched by header name, so their order in the file does
    not matter and absent ones are NULL.  Every field is read as text and
    cast: a missing number is NULL, never NaN or 0, and '2019.0' reads as
    2019.  ``escaped`` says that ``write_raw_csv`` wrote the files; then every
    value comes back as it was.  In other files an empty field is NULL.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", not escaped)
        .option("escape", '"').option("inferSchema", False).option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if escaped:
        raw = raw.option("nullValue", "\\N").option("lineSep", "\n")
    raw = raw.csv(path)
    have = set(raw.columns)

    def field(name: str) -> Column:
        return _unescaped(F.col(name)) if escaped else F.col(name)

    return raw.select(*[
        (_typed_from_text(field(f.name), f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def records_to_table(df: DataFrame, json_col: str, schema: StructType, keep=()) -> DataFrame:
    """Turn a column of JSON records into typed rows; absent fields are NULL."""
    parsed = df.select(*keep, F.from_json(F.col(json_col), schema).alias("_r"))
    return parsed.select(*keep, "_r.*")


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write raw state as headed CSV to a new folder, without losing a value.

    All fields are quoted, with doubled quotes inside.  NULL is written as ``\\N``, and
    backslashes and line breaks with a backslash, so that each row is one line
    and large files can be read in parts.
    """
    texts = df.select(*[_escaped(F.col(c)).alias(c) for c in df.columns])
    (texts.write.mode("errorifexists").option("header", True).option("escape", '"').option("quoteAll", True).option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Write a Parquet table (warehouse, train/test sets, state) to a new folder.

    An existing folder is an error: jobs write each version to a fresh
    folder and never remove an older one.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Save a report (change set, run list, candidate, decision) as JSON Lines in a new folder."""
    df.write.mode("errorifexists").json(path)


def publish_table(spark: SparkSession, df: DataFrame, root: str, partition_by=()) -> str:
    """Write a new version of the table kept at ``root`` and make it the current one.

    The version goes to a fresh folder; a journal entry then points
    readers at it.  Older versions stay in place, so a reader never sees a
    half-replaced table.
    """
    path = attempt_dir(f"{root.rstrip('/')}/versions")
    write_table(df, path, partition_by)
    Journal(spark, f"{root.rstrip('/')}/_current").append({"path": path})
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a table kept with ``publish_table``."""
    entry = Journal(spark, f"{root.rstrip('/')}/_current").latest()
    if entry is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(entry["path"])


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines report with its declared schema."""
    return spark.read.schema(schema).json(path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts for ``path``.

    A folder is used as is.  A single file becomes a one-file glob, since
    file stream sources list a directory (a bare file path has none).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def append_partitions(df: DataFrame, root: str, partition_by) -> None:
    """Add rows to the table at ``root`` as new partition folders; existing files are untouched."""
    df.write.mode("append").partitionBy(*partition_by).parquet(root)
