"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(df: DataFrame) -> DataFrame:
    """A lookup table (dictionary, scope list) for a join, without a broadcast hint.

    Lookups are small, but their size is not assumed: Spark broadcasts a join
    side only when its estimated size (the Parquet file size, at planning) or
    its measured size (the shuffle output, under adaptive execution) is below
    ``spark.sql.autoBroadcastJoinThreshold`` /
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and falls back to a
    shuffled join beyond it. Checking the size that way costs no extra job.
    """
    return df
