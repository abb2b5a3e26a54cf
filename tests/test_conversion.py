"""All tables through CSV files and back, value by value."""

from datetime import datetime

from pyspark.sql import functions as F

from citybeat import cli
from citybeat.plans import conversion
from citybeat.sources.files import csv_sink
from citybeat.sources.tables import TABLE_SCHEMAS, read_table
from tests.helpers import assert_same_rows


def _texts_or_null(df):
    return df.select(*[F.when(F.col(n) != "", F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in df.dtypes])


def test_every_value_survives(spark, odd, tmp_path):
    for name in TABLE_SCHEMAS:
        csv_sink(read_table(spark, odd, name), f"{tmp_path}/csv/{name}")
    report = conversion.convert_tables(spark, f"{tmp_path}/csv", f"{tmp_path}/tables")
    assert_same_rows(report, odd, conversion.TABLE_COLUMNS_SQL)
    for name in TABLE_SCHEMAS:
        before, after = _texts_or_null(read_table(spark, odd, name)), read_table(spark, f"{tmp_path}/tables", name)
        assert before.dtypes == after.dtypes
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_difficult_texts_and_times(spark, tmp_path):
    # Texts made up to be hard to quote.
    texts = ["", None, " a ", "\t", 'say "x", y', '"', "two\nlines", "\r\n end\r", "é漢😀", "\\", "\\\"", "#", "NULL", "a\\", ",", "\n"]
    rows = [(f"f{i}", i, datetime(2024, 1, 2, 3, 4, 5, i * 7), text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_name string, record_no int, arrived_at timestamp_ntz, record string")
    for name, schema in TABLE_SCHEMAS.items():
        csv_sink(df if name == "export_records" else spark.createDataFrame([], schema), f"{tmp_path}/csv/{name}")
    cli.run(spark, cli.parse(["convert-tables", "--csv", f"{tmp_path}/csv", "--out", f"{tmp_path}/out"]))
    got = sorted(map(tuple, read_table(spark, f"{tmp_path}/out", "export_records").collect()), key=lambda r: r[1])
    assert got == [(*r[:3], r[3] or None) for r in rows]
    tables = {name: read_table(spark, f"{tmp_path}/out", name) for name in ("zip_income", "export_records")}
    counts = {(r.dataset, r.column_name): r[4:] for r in conversion.column_contents(tables).collect()}
    assert counts["zip_income", "zip_code"] == (0, 0, 0) and counts["export_records", "record"] == (16, 2, 14)
