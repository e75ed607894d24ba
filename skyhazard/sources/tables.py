"""Helpers for reading input tables and writing results as plain Parquet."""

from collections.abc import Iterable
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyhazard.schemas import INPUT_TABLES
from skyhazard.sources.files import (
    exists,
    file_size,
    escape_glob,
    make_hidden_path,
    rename,
    total_bytes,
)

# Typical Parquet row group size. A row group is the smallest file split that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20

# The default maxFileAge makes a stream skip files over a week older than the newest one, such as backfilled files.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}

# Fixed schema of Spark's binaryFile source.
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition small inputs to parallelize expensive text parsing."""
    return repartition_if_small(read_table(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too few and too small to give each core a split.

    Larger tables keep their input partitioning to avoid a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        len(files) < parallelism
        and total_bytes(spark, files) < parallelism * _ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def read_paths(
    spark: SparkSession, paths: Iterable[str], schema: StructType, **options: str
) -> DataFrame:
    """Read the given Parquet files or directories, returning an empty DataFrame if ``paths`` is empty."""
    patterns = [escape_glob(path) for path in paths]
    if not patterns:
        return (
            spark.range(1)
            .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*patterns)
        .select(*schema.names)
    )


def parse_location(location: str) -> tuple[str, dict[str, str]]:
    """Split a location such as ``landing?maxBytesPerTrigger=10g`` into a path and Spark file source options."""
    path, _, query = location.partition("?")
    return path, dict(parse_qsl(query))


def stream_folder(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Stream Parquet data recursively from a directory, or from a single file."""
    path, options = parse_location(location)
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_STREAM_OPTIONS | options)
        .parquet(_to_glob_pattern(path))
    )


def stream_repartitioned(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Like ``stream_folder``, but repartition to parallelize expensive parsing if the input is a single small file."""
    df = stream_folder(spark, location, schema)
    parallelism = spark.sparkContext.defaultParallelism
    size = file_size(spark, parse_location(location)[0])
    return (
        df.repartition(parallelism, df.columns[0])
        if size and size < parallelism * _ROW_GROUP_BYTES
        else df
    )


def stream_file_names(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of the files that ``stream_folder`` would read, without opening them."""
    files = spark.readStream.load(
        _to_glob_pattern(path),
        "binaryFile",
        _BINARY_FILE,
        **_FILE_STREAM_OPTIONS | options,
    )
    return files.select("path", "length")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back, failing if the table already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but replace any existing table so jobs can be rerun. Partial writes are never visible."""
    spark = df.sparkSession
    parent_dir = path.rpartition("/")[0]
    staging_dir = make_hidden_path(parent_dir, "attempt")
    df.write.parquet(staging_dir)
    commit_folder(spark, staging_dir, path, make_hidden_path(parent_dir, "replaced"))
    return read_paths(spark, [path], df.schema)


def commit_folder(
    spark: SparkSession, staging_dir: str, path: str, archive_dir: str
) -> None:
    """Rename ``staging_dir`` to ``path``, first moving any existing data into ``archive_dir``."""
    if exists(spark, path):
        rename(spark, path, f"{archive_dir}/{path.rpartition('/')[2]}")
    rename(spark, staging_dir, path)


def _to_glob_pattern(path: str) -> str:
    # The streaming file source accepts a single file only when it is given as a glob pattern.
    return (
        f"{escape_glob(path).removesuffix('parquet')}{{parquet}}"
        if path.endswith(".parquet")
        else path
    )
