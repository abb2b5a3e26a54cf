"""The command line, over a small CSV file made up for the test."""

import pytest

from citybeat import cli


def test_convert_with_types_line_breaks_and_partitions(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,area,note\n1,3,"two\nlines"\n2,4,"a ""b"", c"\n', encoding="utf-8")
    cli.run(spark, cli.parse(["convert", "--csv", f"notes={tmp_path}/in.csv", "--schema", "notes=id BIGINT, area INT, note STRING",
                              "--partition-by", "notes=area", "--multiline", "--out", f"{tmp_path}/out"]))
    got = spark.read.parquet(f"{tmp_path}/out/notes")
    assert dict(got.dtypes) == {"id": "bigint", "note": "string", "area": "int"}
    assert sorted(map(tuple, got.select("id", "area", "note").collect())) == [(1, 3, "two\nlines"), (2, 4, 'a "b", c')]
    assert (tmp_path / "out" / "notes" / "area=3").is_dir()


def test_report_by_name(spark, odd, tmp_path):
    cli.run(spark, cli.parse(["report", "victim_age_bands", "--tables", odd, "--out", f"{tmp_path}/bands"]))
    assert spark.read.parquet(f"{tmp_path}/bands").count() > 0
    for name in ("crime_reports", "valid_position", "_avg_by", "nothing"):
        with pytest.raises(SystemExit):
            cli.find_report(name)
