"""Loading raw exports into tables with their declared schemas.

A load checks every declared column and type *before* it writes anything, then
replaces the table's content, so a rerun of the same export never appends a
second copy. Rows are written unchanged: repeats, nulls, case and white space
stay as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matwise.sources import schemas
from matwise.sources.tables import check_files, check_schema


def _files_per_partition_value(spark: SparkSession) -> int:
    # Spread each date over several writers on big clusters, one on small ones.
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 64)


def ingest(
    spark: SparkSession,
    source: str,
    name: str,
    target: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Check ``source`` against table ``name``'s declared schema and write it to ``target``.

    Returns the written table read back. With ``partition_by`` the table is
    partitioned by that column (null values in their own partition); rows of one
    value are hashed over a few writers so one busy day does not make one task
    write all of its rows.
    """
    declared = schemas.TABLES[name]
    # Merging the schemas reads every file's footer, so files that disagree on a type fail here.
    delivered = spark.read.option("mergeSchema", True).parquet(source)
    df = check_schema(delivered, declared, name)
    check_files(delivered, declared, name)
    writer_input = df
    if partition_by is not None:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_files_per_partition_value(spark)))
        writer_input = df.repartition(partition_by, salt)
    writer = writer_input.write.mode("overwrite")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return spark.read.schema(declared).parquet(target).select(*[f.name for f in declared.fields])


def repeated_ids(df: DataFrame, key: str = "article_id") -> DataFrame:
    """Key values occurring in more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def ingest_daily_sales(spark: SparkSession, source: str, target: str) -> DataFrame:
    """The sales and despatch feed, partitioned by business day."""
    return ingest(spark, source, "daily_sales", target, partition_by="date_date")


def ingest_article_properties(spark: SparkSession, source: str, target: str) -> DataFrame:
    return ingest(spark, source, "article_properties", target)


def ingest_articles(spark: SparkSession, source: str, target: str, repeats_target: str) -> DataFrame:
    """The article master, plus a side table of article ids occurring more than once."""
    table = ingest(spark, source, "articles", target)
    repeated_ids(table).write.mode("overwrite").parquet(repeats_target)
    return table
