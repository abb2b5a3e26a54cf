"""All tables from CSV files to typed Parquet in one job, with a count of what every column holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citybeat.sources.files import csv_to_parquet, parquet_scan
from citybeat.sources.tables import TABLE_SCHEMAS, table_path


def _type_name(field: T.StructField) -> str:
    return field.dataType.simpleString().removesuffix("_ntz")


def _values(table: DataFrame) -> DataFrame:
    """``position, value`` for every cell, as text; equal values have equal texts."""
    cells = []
    for i, field in enumerate(table.schema.fields, 1):
        value = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            value = value + F.lit(0.0)  # makes -0.0 and 0.0 the same
        cells.append(F.struct(F.lit(i).alias("position"), value.cast("string").alias("value")))
    return table.select(F.inline(F.array(*cells)))


def column_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every table.

    Each table is read once.  Cells are first counted by column and value, which
    combines before the shuffle, so a value that fills a column costs one row
    per task.
    """
    columns = [(name, i, field.name, _type_name(field))
               for name, table in tables.items() for i, field in enumerate(table.schema.fields, 1)]
    counts = [_values(table).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("position").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
                                       F.count("value").alias("n_distinct"))
              .withColumn("dataset", F.lit(name)) for name, table in tables.items()]
    known = tables[columns[0][0]].sparkSession.createDataFrame(
        columns, "dataset string, position int, column_name string, data_type string")
    return (known.join(reduce(DataFrame.unionByName, counts), ["dataset", "position"], "left")
            .select("dataset", "position", "column_name", "data_type",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_null", "n_distinct")]))


def convert_tables(spark: SparkSession, csv_root: str, out_root: str) -> DataFrame:
    """Converts ``<csv_root>/<table>`` to ``<out_root>/<table>.parquet`` for all tables.

    The result is a table root.  Malformed rows and headers that do not name
    the table's columns fail the job.  Returns ``column_contents`` of the
    Parquet files.
    """
    datasets = {f"{name}.parquet": {"paths": f"{csv_root.rstrip('/')}/{name}", "schema": schema, "options": {"multiline": True}}
                for name, schema in TABLE_SCHEMAS.items()}
    csv_to_parquet(spark, datasets, out_root)
    return column_contents({name: parquet_scan(spark, table_path(out_root, name)) for name in TABLE_SCHEMAS})


def _column_sql(table: str, position: int, field: T.StructField) -> str:
    value = f"nullif({field.name}, '')" if isinstance(field.dataType, T.StringType) else field.name
    return (f"SELECT '{table}' AS dataset, {position}::INT AS position, '{field.name}' AS column_name, "
            f"'{_type_name(field)}' AS data_type, count(*) AS n_rows, count(*) - count({value}) AS n_null, "
            f"count(DISTINCT {value}) AS n_distinct FROM {table}")


TABLE_COLUMNS_SQL = "\nUNION ALL ".join(_column_sql(table, i, field) for table, schema in TABLE_SCHEMAS.items()
                                        for i, field in enumerate(schema.fields, 1))
