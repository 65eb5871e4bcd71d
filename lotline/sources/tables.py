"""Read and write the crawl tables, each stored as a ``<name>.parquet`` file or directory in a data directory."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lotline.schemas import TABLE_SCHEMAS
from lotline.sources.folders import publish, resolve_published_path
from lotline.sources.small_files import extract_partition_value

# Columns that may be stored in Hive-style partition directories, such as ``crawl_id=7/``, instead of in the files.
PARTITION_COLUMNS = ("crawl_id", "page_no")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a crawl table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a crawl table with its declared schema, dropping any extra partition columns."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(resolve_published_path(spark, table_path(data_dir, name)))
        .select(schema.names)
    )


def read_table_recursive(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    """Read a crawl table, in batch or streaming mode, from Parquet files at any depth under ``path``."""
    df = (
        reader.schema(TABLE_SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    file_path = F.col("_metadata.file_path")
    partition_values = {
        column: extract_partition_value(file_path, column).cast(dtype)
        for column, dtype in df.dtypes
        if column in PARTITION_COLUMNS
    }
    return df.withColumns(
        {
            column: F.coalesce(column, value)
            for column, value in partition_values.items()
        }
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition expensive rows if too few file splits would leave most cores idle. Large tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores)


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``listing_cards``: one row per ad as shown on a result page."""
    return read_table(spark, data_dir, "listing_cards")


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``result_pages``: one row per result page capture, repartitioned if needed for parallel parsing."""
    return spread(read_table(spark, data_dir, "result_pages"))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``csv_exports``: one row per saved CSV file, repartitioned if needed for parallel parsing."""
    return spread(read_table(spark, data_dir, "csv_exports"))


def read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``detail_probes``: one row per HTTP request for an ad's detail page."""
    return read_table(spark, data_dir, "detail_probes")


def read_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``crawls``: one row per run of a saved search."""
    return read_table(spark, data_dir, "crawls")


def read_search_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``search_areas``: the cities on the site's search form."""
    return read_table(spark, data_dir, "search_areas")


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back to avoid recomputation."""
    publish(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
