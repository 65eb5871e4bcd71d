"""Read and compact directories of many small files, one row per file. Spark's defaults assume fewer, larger files."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from lotline.functions.text import extract_first_match
from lotline.session import session_setting


def extract_partition_value(path: Column, name: str) -> Column:
    """Extract the value of the ``<name>=<number>/`` partition directory from a file path, or null if absent."""
    return extract_first_match(path, f"/{name}=(-?[0-9]+)/").cast("bigint")


def extract_crawl_id(path: Column) -> Column:
    """Extract ``crawl_id`` from the ``crawl_id=<id>/`` partition directory of a file path, or null if absent."""
    return extract_partition_value(path, "crawl_id").alias("crawl_id")


def read_whole_files(
    spark: SparkSession, path: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read each matching file under ``path`` as a single row, with its text in ``value``."""
    return read_text_files(spark, path, wholetext=True, pathGlobFilter=glob_pattern)


def read_text_files(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Recursively read the text files under ``path`` into a ``value`` column."""
    with _limit_listing_parallelism(spark):
        return spark.read.text(path, recursiveFileLookup=True, **options)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file under ``path``. Files are opened only if ``content`` is selected."""
    with _limit_listing_parallelism(spark):
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing parallelism. By default, Spark launches one task per directory."""
    max_tasks = 4 * spark.sparkContext.defaultParallelism
    return session_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(max_tasks),
    )


def lower_file_open_cost(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the estimated file open cost. Spark's 4 MB default limits each task to 32 files."""
    return session_setting(spark, "spark.sql.files.openCostInBytes", "32k")


def compact_into_table(files_df: DataFrame, path: str) -> DataFrame:
    """Compact small-file rows into a new Parquet table and return it. Never overwrites: crawl data is irreplaceable."""
    with lower_file_open_cost(files_df.sparkSession):
        files_df.write.parquet(path)
    return files_df.sparkSession.read.schema(files_df.schema).parquet(path)
