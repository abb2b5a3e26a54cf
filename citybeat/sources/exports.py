"""Weekly export files: parsing and validating CSV records.

Each export file is a CSV file whose first record is a header naming the 27
report columns.  The records arrive as one row per CSV record
``(file_name, record_no, arrived_at, record)``; quoted fields may contain
commas, doubled quotes and line breaks.

A data record is *valid* when it has exactly 27 fields under comma
separation with double-quote quoting and doubled inner quotes, its integer
fields hold integers or are empty, its coordinates are decimals or empty,
both dates read as ``MM/DD/YYYY hh:mm:ss AM`` (or PM), and the key fields
(dr_no, date_rptd, date_occ, area, crm_cd) are present.  An empty field is
NULL; text fields keep their white space.

Parsing runs JVM-side with regular expressions, record by record, so it
needs no shuffle and splits across tasks like any scan.  A field follows a
comma (one is put before the record) and is either a double-quoted run
(doubled quotes inside) or a run without commas; the possessive quantifiers
never backtrack, so long fields cannot exhaust the regex engine's stack.  A
record whose fields do not make up the whole text, because something follows
a closing quote, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citybeat.functions.dates import full_timestamp
from citybeat.sources.tables import REPORT_COLUMNS, REPORT_NAMES

EXPECTED_HEADER = ",".join(REPORT_NAMES)
REQUIRED_FIELDS = ["dr_no", "date_rptd", "date_occ", "area", "crm_cd"]
# One CSV field after a comma: quoted, or free of commas.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

REJECT_REASONS = ("empty", "unbalanced_quote", "field_count", "bad_value")


def _unquote(field: Column) -> Column:
    """Text of one raw field: quotes removed, doubled quotes undone, empty as NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when((field != "") & (field != '""'), F.when(quoted, inner).otherwise(field))


def _typed_field(name: str, dtype: T.DataType, raw: Column) -> tuple[Column, Column]:
    """(typed value, field is acceptable) for one raw text field."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        sql_type = "int" if isinstance(dtype, T.IntegerType) else "bigint"
        value = F.when(raw.rlike(_INT_TEXT), raw.try_cast(sql_type))
        return value, raw.isNull() | value.isNotNull()
    if isinstance(dtype, T.DoubleType):
        value = F.when(raw.rlike(_DECIMAL_TEXT), raw.try_cast("double"))
        return value, raw.isNull() | value.isNotNull()
    if name in ("date_rptd", "date_occ"):
        return raw, raw.isNull() | full_timestamp(raw).isNotNull()
    return raw, F.lit(True)


def parse_export_records(records: DataFrame) -> DataFrame:
    """Every export record with its validation outcome and typed fields.

    Output columns: ``file_name, record_no, arrived_at, record, is_header,
    reason`` (NULL for valid data records and headers), ``is_valid`` and the
    27 report columns typed as in the archive (dates still text), filled only
    for valid records.

    The work is staged in projections (fields, texts, typed values, checks)
    so every expression is evaluated once per record.  The typed values of a
    valid record travel as one struct: a condition for each of them makes the
    generated method so long that the JVM no longer compiles it.
    """
    rec = F.col("record")
    base = ["file_name", "record_no", "arrived_at", "record"]
    has_quotes = F.contains(rec, F.lit('"'))
    quoted = F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(_FIELD), 1)
    # Without quotes, fields are what stands between commas, which is much cheaper to find.
    fields = records.select(*base, F.when(has_quotes, quoted).otherwise(F.split(rec, ",", -1)).alias("_f"))
    plain = F.transform("_f", lambda x: F.when(x != "", x))
    texts = fields.select(*base, F.size("_f").alias("_n"), (~has_quotes | (F.array_join("_f", ",") == rec)).alias("_whole"),
                          F.when(has_quotes, F.transform("_f", _unquote)).otherwise(plain).alias("_t"))
    typed_cols, ok_cols = [], []
    for i, (name, dtype) in enumerate(REPORT_COLUMNS):
        value, ok = _typed_field(name, dtype, F.get("_t", i))
        typed_cols.append(value.alias(name))
        ok_cols.append(ok.alias(f"_ok_{i}"))
    typed = texts.select(*base, "_n", "_whole", *typed_cols, *ok_cols)
    values_ok = F.col("_whole")
    for i in range(len(REPORT_COLUMNS)):
        values_ok = values_ok & F.col(f"_ok_{i}")
    for name in REQUIRED_FIELDS:
        values_ok = values_ok & F.col(name).isNotNull()
    is_header = F.col("record_no") == 1
    # ``translate`` would look up every character of the record, which took a third of all parsing time.
    quotes = F.octet_length(rec) - F.octet_length(F.replace(rec, F.lit('"'), F.lit("")))
    reason = (F.when(is_header, F.lit(None).cast("string"))
              .when(rec.rlike(r"^\s*$"), F.lit("empty"))
              .when(quotes % 2 == 1, F.lit("unbalanced_quote"))
              .when(F.col("_n") != len(REPORT_COLUMNS), F.lit("field_count"))
              .when(~values_ok, F.lit("bad_value")))
    # The outcome leaves through a one-row ``inline`` (a Generate node).  A
    # filter on the outcome cannot be pushed below a Generate, so callers that
    # keep only valid records filter here instead of having Catalyst inline
    # the whole parse into the filter condition once per referenced field.
    checks = typed.select(*base, *REPORT_NAMES, is_header.alias("is_header"), reason.alias("reason"))
    is_valid = ~F.col("is_header") & F.col("reason").isNull()
    outcome = F.struct("is_header", "reason", is_valid.alias("is_valid"),
                       F.when(is_valid, F.struct(*REPORT_NAMES)).alias("_report"))
    return (checks.select(*base, F.inline(F.array(outcome)))
            .select(*base, "is_header", "reason", "is_valid", *[F.col(f"_report.{n}").alias(n) for n in REPORT_NAMES]))


def only_valid(parsed: DataFrame) -> DataFrame:
    """Valid data records among parsed ones: ``file_name, record_no, arrived_at`` and the 27 typed columns."""
    return parsed.where("is_valid").select("file_name", "record_no", "arrived_at", *REPORT_NAMES)


def valid_records(records: DataFrame) -> DataFrame:
    """Valid data records: ``file_name, record_no, arrived_at`` and the 27 typed columns."""
    return only_valid(parse_export_records(records))


def with_typed_dates(df: DataFrame) -> DataFrame:
    """Replace the text report dates of valid records by DATE values."""
    return (df.withColumn("date_rptd", F.to_date(full_timestamp("date_rptd")))
              .withColumn("date_occ", F.to_date(full_timestamp("date_occ"))))


def rejected_records(records: DataFrame) -> DataFrame:
    """Malformed data records with the first reason that applies."""
    return (parse_export_records(records)
            .where(~F.col("is_header") & ~F.col("is_valid"))
            .select("file_name", "record_no", "record", "reason"))


def header_matches(header: Column) -> tuple[Column, Column]:
    """(exact match, match ignoring case and spaces around names) of a header text."""
    expected = F.lit(EXPECTED_HEADER)
    exact = F.coalesce(header == expected, F.lit(False))
    norm = F.array_join(F.transform(F.split(header, ",", -1), lambda x: F.upper(F.regexp_replace(x, r"^\s+|\s+$", ""))), ",")
    loose = F.coalesce(norm == F.upper(expected), F.lit(False))
    return exact, loose


def file_week(file_name) -> Column:
    """Week date from an export path ``exports/YYYY-MM-DD/...``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, r"exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1),
                         "yyyy-MM-dd")
