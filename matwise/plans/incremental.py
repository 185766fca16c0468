"""Keeping period sales totals current by merging daily loads into a maintained table.

A *load* is the set of feed rows sharing the UTC date of ``loaded_at`` (rows
without one form a load of their own). The state holds each load's sums per
article and country, and a ledger of what every merge took in:

    <state>/pending/v=<n>/   loads that merge n is taking in, with their row counts and digests
    <state>/sums/v=<n>/      their sums per article and country
    <state>/ledger/v=<n>/    the same loads, written last

A load may arrive in parts, be corrected later or be withdrawn. A merge counts and
digests what the feed holds of each load for the period's sums, and sums again every load that
differs from the ledger; those sums replace the load's earlier ones. The digest adds up row
hashes, so the order of rows does not matter and repeats count. The maintained table
adds up the latest sums of all loads.
A stop at any point leaves the ledger as it was: the next merge overwrites what
the stopped one wrote. Merging again without new rows changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.operators.quality import utc_date
from matwise.operators.sales import period_sales_rows, sum_sales

SUMS_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("actualised_sales_qty", T.LongType()),
    T.StructField("net_despatch_qty", T.LongType()),
    T.StructField("v", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("digest", T.DecimalType(38, 0)),
    T.StructField("v", T.IntegerType()),
])

#: What a load's sums depend on.
SUMMED_COLUMNS = ("article_id", "country_code", "actualised_sales_qty", "net_despatch_qty")


def with_load_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("load_date", utc_date(F.col("loaded_at")))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per load, its row count and digest at its latest merge and that merge's number."""
    ledger = _read(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)
    latest = [F.max_by(name, "v").alias(name) for name in ("n_rows", "digest")]
    return ledger.groupBy("load_date").agg(*latest, F.max("v").alias("v"))


def current_version(spark: SparkSession, state_dir: str) -> int:
    """Number of the last completed merge (0 before the first)."""
    return read_ledger(spark, state_dir).agg(F.coalesce(F.max("v"), F.lit(0))).first()[0]


def read_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained table as of the last completed merge."""
    sums = _read(spark, f"{state_dir}/sums", SUMS_SCHEMA).alias("s")
    ledger = read_ledger(spark, state_dir).alias("l")
    latest = F.col("s.load_date").eqNullSafe(F.col("l.load_date")) & (F.col("s.v") == F.col("l.v"))
    return sum_sales(sums.join(ledger, latest, "left_semi"))


def load_digests(rows: DataFrame) -> DataFrame:
    """``load_date``, ``n_rows`` and ``digest`` of each load's rows."""
    row_hash = F.xxhash64(*SUMMED_COLUMNS).cast("decimal(20,0)")
    return rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row_hash).cast("decimal(38,0)").alias("digest"))


def _loaded_within(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Sales loaded between the first and last of some load dates, so that a scan can skip files of other times."""
    first, last, undated = loads.agg(F.min("load_date"), F.max("load_date"), F.count_if(F.col("load_date").isNull())).first()
    if first is None or undated:
        return sales
    midnight = lambda day: F.timestamp_seconds(F.unix_date(F.lit(day)).cast("bigint") * 86_400)
    return sales.where((F.col("loaded_at") >= midnight(first)) & (F.col("loaded_at") < midnight(last + dt.timedelta(days=1))))


def merge_pending_loads(
    spark: SparkSession,
    sales: DataFrame,
    state_dir: str,
    settings: DeclarationSettings = DEFAULT_SETTINGS,
    through: dt.date | None = None,
) -> int:
    """Merge every load that is new or has changed (optionally only loads up to ``through``); return the version.

    ``through`` limits which loads count as arrived, which is how a daily
    schedule merges one day's load at a time.
    """
    v = current_version(spark, state_dir)
    arrived = F.lit(True) if through is None else F.col("load_date") <= F.lit(through)
    ledger = read_ledger(spark, state_dir)
    # A merged load that the feed no longer holds has no rows now.
    withdrawn = ledger.select("load_date", F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("decimal(38,0)").alias("digest"))
    held = load_digests(with_load_date(period_sales_rows(sales, settings))).unionByName(withdrawn).where(arrived)
    held = held.groupBy("load_date").agg(F.sum("n_rows").alias("n_rows"), F.sum("digest").cast("decimal(38,0)").alias("digest")).alias("c")
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"l.{name}")) for name in ("load_date", "n_rows", "digest")]
    # Written first, so that the ledger tells the rows the sums were made for.
    path = f"{state_dir}/pending/v={v + 1}"
    held.join(ledger.alias("l"), same[0] & same[1] & same[2], "left_anti").coalesce(1).write.mode("overwrite").parquet(path)
    pending = spark.read.schema(LEDGER_SCHEMA).parquet(path).drop("v")
    if pending.isEmpty():
        return v
    rows = with_load_date(period_sales_rows(_loaded_within(sales, pending), settings)).alias("r")
    taken = rows.join(pending.alias("p"), F.col("r.load_date").eqNullSafe(F.col("p.load_date")), "left_semi")
    sum_sales(taken, ("load_date", "article_id", "country_code")).write.mode("overwrite").parquet(f"{state_dir}/sums/v={v + 1}")
    pending.write.mode("overwrite").parquet(f"{state_dir}/ledger/v={v + 1}")
    return v + 1


def incremental_sales_merge(
    spark: SparkSession, sales: DataFrame, state_dir: str, settings: DeclarationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge all pending loads and return the maintained table."""
    merge_pending_loads(spark, sales, state_dir, settings)
    return read_table(spark, state_dir)
