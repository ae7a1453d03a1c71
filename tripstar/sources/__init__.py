"""Readers for the raw inputs and source-level checks.

Raw files are read in place and never modified. The reader follows the file's
kind (Parquet by default, CSV with a header by suffix). Trip files can be read
together with each row's position in its file (``_metadata``), which gives the
fact table dense surrogate keys and the stable trip key their meaning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The trip columns the warehouse model reads, with the types it stores them as.
TRIP_MODEL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("total_amount", "double"),
)

# Columns added by :func:`read_trips` when positions are requested.
SOURCE_FILE = "source_file"
SOURCE_PATH = "source_path"
ROW_INDEX = "row_index"


class SourceError(RuntimeError):
    """A raw source is missing, empty or unreadable."""


def _located(spark: SparkSession, path: str):
    """A path and its file system, for any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder``, or None if nothing is there."""
    target, files = _located(spark, path)
    if not files.exists(target):
        return None
    return "file" if files.getFileStatus(target).isFile() else "folder"


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if the folder is missing."""
    target, files = _located(spark, path)
    return [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the last complete table in a folder of versions, whose names sort by age; None if there is none."""
    for name in sorted(folder_entries(spark, folder), reverse=True):
        if path_kind(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    target, files = _located(spark, path)
    files.delete(target, True)


def _is_csv(path: str) -> bool:
    return path.lower().rstrip("/").endswith((".csv", ".csv.gz"))


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw source, choosing the reader by the path's suffix.

    CSV files are read with a header line and inferred column types, as an
    exploration would; Parquet carries its own schema.
    """
    if _is_csv(path):
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.parquet(path)


def read_trips(spark: SparkSession, path: str | Sequence[str],
               with_position: bool = False) -> DataFrame:
    """Read trip file(s) as stored, optionally with each row's file and position.

    With ``with_position`` the frame gets ``source_file`` (the file's name),
    ``source_path`` (its full path) and ``row_index`` (0-based row number
    inside that file), taken from the Parquet
    scan's metadata before any filter, so they describe the file, not a plan.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if any(_is_csv(p) for p in paths):
        df = spark.read.csv(paths, header=True, inferSchema=True)
        if with_position:
            raise SourceError("row positions need Parquet trip files")
        return df
    df = spark.read.parquet(*paths)
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_name").alias(SOURCE_FILE),
            F.col("_metadata.file_path").alias(SOURCE_PATH),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def match_columns(df: DataFrame, wanted: Sequence[tuple[str, str]],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Select ``wanted`` (name, type) columns, matching names ignoring case.

    Each column is cast to its declared type; a column the file lacks is read
    as NULL of that type. Columns named in ``keep`` are passed through as-is.
    Casting is strict (ANSI): a value that does not fit fails the job rather
    than turning silently into NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in wanted:
        found = by_lower.get(name.lower())
        if found is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(f"`{found}`").cast(dtype).alias(name))
    cols.extend(F.col(f"`{k}`") for k in keep)
    return df.select(*cols)


def model_trips(df: DataFrame) -> DataFrame:
    """The eight model columns of a trip frame, typed as the warehouse stores them.

    Position columns (``source_file``, ``source_path``, ``row_index``) and a
    ``source_month`` tag are kept when present.
    """
    extra = [c for c in (SOURCE_FILE, SOURCE_PATH, ROW_INDEX, "source_month")
             if c in df.columns]
    return match_columns(df, TRIP_MODEL_COLUMNS, keep=extra)


_DESCRIBE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
])


def describe_schema(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each source: position, exact name and Spark SQL type.

    Only the schemas (metadata) reach the driver, never rows.
    """
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in sources.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, _DESCRIBE_SCHEMA)


def _listing(spark: SparkSession, name: str, path: str) -> tuple[int, int]:
    """Number of files under ``path`` and their total size in bytes.

    The file index lists every file, empty ones included; the binary-file
    source, read without its content column, gives the sizes (its scan skips
    empty files, which add nothing to the total).
    """
    try:
        listing = spark.read.format("binaryFile").load(path)
        n_files = len(listing.inputFiles())
        total = listing.agg(F.sum("length")).first()[0] or 0
    except AnalysisException as err:
        raise SourceError(f"source {name!r} is missing: {path}") from err
    return n_files, total


_CHECK_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _diagnose(spark: SparkSession, name: str, path: str, err: Exception | None) -> SourceError:
    """Name what is wrong with a source that could not be read or has no rows."""
    n_files, total = _listing(spark, name, path)
    if n_files == 0:
        return SourceError(f"source {name!r} is missing: no files at {path}")
    if total == 0:
        return SourceError(f"source {name!r} is zero bytes long: {path}")
    if err is not None:
        return SourceError(f"source {name!r} is unreadable: {path}: {err}")
    return SourceError(f"source {name!r} has no rows: {path}")


def check_sources(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Confirm each named source exists, has bytes and has rows.

    Returns one row per source with its row count. Raises :class:`SourceError`
    naming the first source that is missing, zero bytes long, unreadable or
    without rows, so a build that calls this first never starts on a bad
    input. A readable source costs one count (Parquet answers it from file
    footers); the file listing is consulted only to explain a failure.
    """
    counts = []
    for name, path in sources.items():
        try:
            n = read_source(spark, path).count()
        except Exception as err:
            raise _diagnose(spark, name, path, err) from err
        if n == 0:
            raise _diagnose(spark, name, path, None)
        counts.append((name, n))
    return spark.createDataFrame(counts, _CHECK_SCHEMA)
