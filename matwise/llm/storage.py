"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
import uuid
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from matwise.sources.workspace import shared_dir, written
from matwise.sources.tables import table_path

T = TypeVar("T")


def share(spark: SparkSession, value: T) -> "Broadcast[T]":
    """Broadcast a value of bounded size to functions of this package.

    Their Python workers look for the package where the driver has it, besides
    where it is installed.
    """
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", here)
    return spark.sparkContext.broadcast(value)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet, inside the folder all executors share."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def read_texts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` and further named columns of the documents table."""
    return spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", *columns)
