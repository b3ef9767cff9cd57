"""Access to the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))
