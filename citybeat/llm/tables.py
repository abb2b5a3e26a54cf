"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citybeat.session import new_output_dir

# White space as the corpus jobs understand it: blank, tab, line feed,
# vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the session's shared folder and read it back.

    Later steps read the files instead of repeating the work that made them,
    and a lost executor costs only its running tasks.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
