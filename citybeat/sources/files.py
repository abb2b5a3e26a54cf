"""CSV and Parquet files: readers, writers and a CSV-to-Parquet conversion.

Paths are handed to Spark unchanged, so local folders, ``hdfs://`` and
object-store URIs all work.  The CSV dialect is a header row, UTF-8, commas
and doubled quotes; text keeps its white space on both read and write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_MODES = {"fail": "FAILFAST", "keep": "PERMISSIVE", "drop": "DROPMALFORMED"}
CORRUPT_COLUMN = "_corrupt_record"
FILE_ROWS = 200_000  # rows of a written CSV file; with line breaks in texts, one task reads a whole file


def csv_scan(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None,
             infer: bool = False, on_malformed: str = "fail", multiline: bool = False,
             **options: str) -> DataFrame:
    """Reads CSV files as a typed table.

    With an explicit ``schema`` the header is checked against it by name.
    ``on_malformed``: ``fail`` raises on the first malformed row, ``keep``
    keeps it with NULL fields and its text in ``_corrupt_record``, ``drop``
    skips it.  ``multiline`` allows quoted line breaks (each file is then
    parsed by one task).  Without a schema every column is text unless
    ``infer`` is set.
    """
    opts = dict(CSV_DIALECT)
    opts.update({"mode": _MODES[on_malformed], "multiLine": str(multiline).lower()})
    reader = spark.read.options(**opts).options(**options)
    if schema is not None:
        if on_malformed == "keep" and CORRUPT_COLUMN not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        reader = reader.schema(schema).option("enforceSchema", "false")
        if on_malformed == "keep":
            reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes CSV files with a header, quoting fields that need it and keeping white space.

    NULL and empty texts both become empty fields.  Files hold ``FILE_ROWS``
    rows at most, so that tasks that read them stay small however large the table is.
    """
    df.write.mode(mode).options(**CSV_DIALECT, emptyValue="", maxRecordsPerFile=FILE_ROWS).csv(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: Sequence[str] = (), compression: str = "snappy") -> None:
    """Writes a table as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_scan(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None,
                 where: Column | str | None = None) -> DataFrame:
    """Reads Parquet with the filter and projection placed right on the scan.

    Catalyst turns ``where`` into partition filters (partition columns) and
    pushed row-group filters (other columns), and ``columns`` into the read
    schema, so only the needed columns and row groups are read.
    """
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def csv_to_parquet(spark: SparkSession, datasets: Mapping[str, Mapping], out_root: str,
                   mode: str = "errorifexists") -> DataFrame:
    """Converts several CSV datasets to Parquet, one folder per dataset.

    ``datasets`` maps a name to ``{"paths": ..., "schema": ..., "options": {...},
    "partition_by": [...]}``.  Rows are counted while they are written (an
    observed metric), so malformed rows cannot escape the count the way
    they can with a later ``count()`` that parses fewer columns.  Returns
    ``(dataset, n_rows)``.
    """
    results = []
    for name, spec in datasets.items():
        df = csv_scan(spark, spec["paths"], schema=spec.get("schema"), **dict(spec.get("options", {})))
        obs = Observation(f"rows_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
        parquet_sink(observed, f"{out_root.rstrip('/')}/{name}", mode=mode,
                     partition_by=spec.get("partition_by", ()))
        results.append((name, int(obs.get["n_rows"])))
    return spark.createDataFrame(results, "dataset string, n_rows bigint")
