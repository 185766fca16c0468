"""Finding and repairing where a loaded copy of the sales feed differs from the feed.

Feed and copy are first compared by sums of row hashes, one for each slice (the rows of one
load date, business day and country). Sums do not depend on the order of rows and take repeats into
account. Rows are compared only in slices whose sums differ, and only these slices are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matwise.functions.joins import lookup
from matwise.sources import schemas
from matwise.sources.parts import PartTable, same_keys

SLICE = ["load_date", "date_date", "country_code"]
#: Sales rows with the UTC date of their load.
SLICED_SALES = T.StructType([*schemas.DAILY_SALES.fields, T.StructField("load_date", T.DateType())])


def with_load_date(sales: DataFrame) -> DataFrame:
    """Adds the UTC date of ``loaded_at``, whatever the session's time zone."""
    return sales.withColumn("load_date", F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int")))


def _digests(rows: DataFrame) -> DataFrame:
    """Per slice the number of rows and two sums of row hashes."""
    row = F.struct(*[F.col(c) for c in sorted(rows.columns)])
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(20,0)"))
    return rows.groupBy(*SLICE).agg(F.count("*").alias("n"), total(1).alias("h1"), total(2).alias("h2"))


def differing_slices(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """The keys of slices that do not hold the same rows equally often."""
    sides = _digests(feed).withColumn("side", F.lit(1)).union(_digests(loaded).withColumn("side", F.lit(-1)))
    balance = sides.groupBy(*SLICE).agg(*[F.sum(F.col(c) * F.col("side")).alias(c) for c in ("n", "h1", "h2")])
    return balance.where("n <> 0 OR h1 <> 0 OR h2 <> 0").select(SLICE)


def slice_differences(feed: DataFrame, loaded: DataFrame, slices: DataFrame) -> DataFrame:
    """Rows of feed and copy per given slice, those the copy lacks and those it has too many, repeats counted."""
    chosen = lambda rows: rows.join(lookup(slices), same_keys(rows, slices, SLICE), "left_semi")
    sides = chosen(feed).withColumn("side", F.lit(1)).unionByName(chosen(loaded).withColumn("side", F.lit(-1)))
    per_row = sides.groupBy(*feed.columns).agg(F.count_if(F.col("side") > 0).alias("fed"), F.count_if(F.col("side") < 0).alias("held"))
    return per_row.groupBy(*SLICE).agg(
        F.sum("fed").alias("feed_rows"), F.sum("held").alias("loaded_rows"),
        F.sum(F.greatest(F.col("fed") - F.col("held"), F.lit(0))).alias("missing_rows"), F.sum(F.greatest(F.col("held") - F.col("fed"), F.lit(0))).alias("surplus_rows"),
    )


def reconcile(sales: DataFrame, copy: PartTable, report_path: str) -> DataFrame:
    """Report every slice in which the copy differs from ``sales``, then replace these slices in the copy.

    The report is written to ``report_path``, a new folder, before the copy changes, and read back.
    """
    feed, loaded, spark = with_load_date(sales), copy.read(), sales.sparkSession
    slice_differences(feed, loaded, differing_slices(feed, loaded)).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    slices = report.select(SLICE)
    if not slices.isEmpty():
        copy.replace(slices, feed.join(lookup(slices), same_keys(feed, slices, SLICE), "left_semi"))
    return report
