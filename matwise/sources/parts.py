"""A stored table whose parts are replaced one by one.

A part is all rows with the same values in some key columns. Replacing parts writes
their new rows beside the old ones, then lists the keys that they replace. Readers take
each part's newest listed rows, so other parts are never rewritten and a stop in
between leaves every part either old or new. A new run completes what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def same_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Whether rows of two tables agree in all keys; null equals null."""
    equal = a[keys[0]].eqNullSafe(b[keys[0]])
    for key in keys[1:]:
        equal = equal & a[key].eqNullSafe(b[key])
    return equal


class PartTable:
    """The table stored at ``path``, with parts told apart by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys

    def _stored(self, kind: str, fields: list[T.StructField]) -> DataFrame:
        return self.spark.read.schema(T.StructType([*fields, T.StructField("version", T.IntegerType())])).parquet(f"{self.path}/{kind}")

    def create(self, rows: DataFrame) -> None:
        """Store the first version of the table. The path must be new."""
        rows.select(self.schema.names).write.parquet(f"{self.path}/rows/version=0")
        rows.select(self.keys).limit(0).write.parquet(f"{self.path}/parts/version=0")

    def read(self) -> DataFrame:
        """The table as it stands."""
        rows = self._stored("rows", self.schema.fields)
        replaced = self._stored("parts", [self.schema[k] for k in self.keys]).groupBy(*self.keys).agg(F.max("version").alias("newest"))
        # Few parts are ever replaced, so Spark can send their keys to the rows.
        kept = rows.join(replaced, same_keys(rows, replaced, self.keys), "left").where(F.coalesce("newest", F.lit(0)) == rows["version"])
        return kept.select(*[rows[name] for name in self.schema.names])

    def replace(self, parts: DataFrame, rows: DataFrame) -> None:
        """Let ``rows`` take the place of everything in ``parts`` (their keys); a part without rows is removed."""
        version = self._stored("rows", self.schema.fields).agg(F.max("version")).first()[0] or 0
        listed = self._stored("parts", [self.schema[k] for k in self.keys]).agg(F.max("version")).first()[0] or 0
        folder = f"version={max(version, listed) + 1}"
        rows.select(self.schema.names).write.mode("overwrite").parquet(f"{self.path}/rows/{folder}")
        parts.select(self.keys).distinct().write.mode("overwrite").parquet(f"{self.path}/parts/{folder}")
