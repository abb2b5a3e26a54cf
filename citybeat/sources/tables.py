"""The report tables and their schemas.

A *table root* is any folder (local, HDFS or object store URI) that holds
one Parquet dataset per table, named ``<table>.parquet``.  Paths are handed
to Spark unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 27 columns of a crime report, in the order of the archive and of the
# weekly export files.
REPORT_COLUMNS = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

REPORT_NAMES = [name for name, _ in REPORT_COLUMNS]
REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_COLUMNS])

# Same columns with the two report dates typed as DATE.
TYPED_REPORT_SCHEMA = T.StructType([
    T.StructField(n, T.DateType() if n in ("date_rptd", "date_occ") else t, True)
    for n, t in REPORT_COLUMNS
])

EXPORT_RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("record_no", T.IntegerType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("record", T.StringType(), False),
])


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


TABLE_SCHEMAS = {
    "crime_reports": REPORT_SCHEMA,
    "export_records": EXPORT_RECORD_SCHEMA,
    "geo_zip_lookup": _schema(lat=T.DoubleType(), lon=T.DoubleType(), zip_code=T.StringType()),
    "police_stations": _schema(station_id=T.IntegerType(), division=T.StringType(), address=T.StringType(),
                               prec=T.IntegerType(), x=T.DoubleType(), y=T.DoubleType()),
    "zip_income": _schema(zip_code=T.IntegerType(), community=T.StringType(), median_income=T.StringType()),
    "descent_codes": _schema(code=T.StringType(), description=T.StringType()),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a table root, as Spark reads its Parquet files."""
    return spark.read.parquet(table_path(root, name))


def crime_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crime_reports")


def export_records(spark: SparkSession, root: str) -> DataFrame:
    """Export records, spread over every core when the scan alone would use fewer.

    Validating export text is CPU-heavy.  A small export table stored as one
    large row group scans as a single task; it is then spread round-robin so
    the parse uses the whole cluster.  Large inputs already scan as many
    tasks and are left unchanged, so no shuffle is added at scale.
    """
    df = read_table(spark, root, "export_records")
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def police_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "police_stations")


def geo_zip_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_zip_lookup")


def zip_income(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zip_income")


def descent_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "descent_codes")
