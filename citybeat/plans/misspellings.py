"""Addresses that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.functions.text import normalize_address
from citybeat.plans.common import count_reports
from citybeat.session import shared_dir
from citybeat.sources.tables import crime_reports


def one_error_apart(reports: DataFrame) -> DataFrame:
    """``address_a, address_b, n_reports_a, n_reports_b`` for addresses one character apart with equal digits.

    Every address is indexed by what is left when one character is taken out.
    Two addresses with the same rest and the same gap differ by a replaced
    character; a rest that is itself an address lacks one.  So only true pairs
    ever meet, however many addresses there are.  Digits must agree, so only
    other characters are taken out.  Reports without an address are left out.
    """
    shared_dir(reports.sparkSession)
    addresses = count_reports(reports.select("dr_no", normalize_address("location").alias("address")).where("address IS NOT NULL"),
                              ["address"]).checkpoint()
    char = lambda at: F.substring("address", at, F.lit(1))
    gaps = (addresses.select(F.struct("address", "n_reports").alias("one"), "address",
                             F.explode(F.sequence(F.lit(1), F.char_length("address"))).alias("gap"))
            .where(~char(F.col("gap")).rlike("[0-9]"))
            .select("one", "gap", (char(F.col("gap")) == char(F.col("gap") + 1)).alias("doubled"),
                    F.concat(F.substring("address", F.lit(1), F.col("gap") - 1),
                             F.substring("address", F.col("gap") + 1, F.char_length("address"))).alias("rest")))
    replaced = (gaps.select("one", "gap", "rest").join(gaps.select(F.col("one").alias("other"), "gap", "rest"), ["rest", "gap"])
                .where("one.address < other.address"))
    # Of doubled letters, either can be the one too many: only the last counts.
    missing = (gaps.where(~F.col("doubled"))
               .join(addresses.select(F.col("address").alias("rest"), F.struct("address", "n_reports").alias("other")), "rest"))
    return (replaced.select("one", "other").union(missing.select("one", "other"))
            .select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
            .select(F.col("a.address").alias("address_a"), F.col("b.address").alias("address_b"),
                    F.col("a.n_reports").alias("n_reports_a"), F.col("b.n_reports").alias("n_reports_b")))


def misspelled_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Candidates for one and the same address among all reports."""
    return one_error_apart(crime_reports(spark, root))


MISSPELLED_ADDRESSES_SQL = r"""
WITH r AS (SELECT dr_no, upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address FROM crime_reports),
a AS (SELECT address, count(DISTINCT dr_no) AS n, regexp_replace(address, '[^0-9]', '', 'g') AS digits
      FROM r WHERE address <> '' GROUP BY address)
SELECT a.address AS address_a, b.address AS address_b, a.n AS n_reports_a, b.n AS n_reports_b
FROM a JOIN a b ON a.digits = b.digits AND a.address < b.address
WHERE abs(length(a.address) - length(b.address)) <= 1 AND levenshtein(a.address, b.address) = 1
"""
