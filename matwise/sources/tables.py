"""Reading the input tables with their declared schemas.

A catalog is a folder holding one Parquet table per input (``<root>/<name>.parquet``).
Every reader checks that the declared columns exist with the declared types and
selects exactly those columns, so Parquet scans read no other column.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matwise.sources import schemas


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it with another type."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    # Parquet timestamps may be read as zone-less or zone-aware; both are instants.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps) and isinstance(actual, stamps):
        return isinstance(actual, T.TimestampType)
    return actual == declared


def check_schema(df: DataFrame, declared: T.StructType, name: str = "input") -> DataFrame:
    """Return ``df`` reduced to the declared columns, or raise ``SchemaMismatch``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _same_type(fields[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def check_files(df: DataFrame, declared: T.StructType, name: str = "input") -> None:
    """Raise ``SchemaMismatch`` if any Parquet file behind ``df`` lacks a declared column.

    Spark reads such a column as nulls. Only the footers of the files are read, several at a time;
    columns that the path of a file gives are not looked for in it.
    """
    files = df.inputFiles()
    if len(files) < 2:  # a single file's schema is that of ``df``
        return
    context = df.sparkSession.sparkContext
    java, settings = context._jvm, context._jsc.hadoopConfiguration()

    def lacking(file: str) -> list[str]:
        source = java.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(java.org.apache.hadoop.fs.Path(java.java.net.URI(file)), settings)
        reader = java.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            schema = reader.getFileMetaData().getSchema()
            return [f.name for f in declared.fields if not schema.containsField(f.name) and f"/{f.name}=" not in file]
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, columns in zip(files, pool.map(lacking, files)):
            if columns:
                raise SchemaMismatch(f"{name}: {file} lacks {', '.join(columns)}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a catalog folder, checked against its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    checked = check_schema(df, schemas.TABLES[name], name)
    check_files(df, schemas.TABLES[name], name)
    return checked


def scan_properties(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "article_properties")


def scan_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_sales")


def scan_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles")


def register_tables(spark: SparkSession, root: str, prefix: str) -> dict[str, str]:
    """Name a folder's tables in the session catalog, as ``prefix`` and table name; returns the names by table.

    Only the names are made or replaced. The files stay where they are.
    """
    names = {table: f"{prefix}{table}" for table in schemas.TABLES}
    for table, name in names.items():
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=table_path(root, table), source="parquet")
    return names


@dataclass(frozen=True)
class DeclarationInputs:
    """The seven tables a declaration reads."""

    article_properties: DataFrame
    daily_sales: DataFrame
    articles: DataFrame
    material_names: DataFrame
    material_aliases: DataFrame
    scope_categories: DataFrame
    scope_suppliers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "DeclarationInputs":
        return cls(**{name: read_table(spark, root, name) for name in schemas.TABLES})

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str]) -> "DeclarationInputs":
        """Tables resolved by catalog name (``{"articles": "retail.master.articles", ...}``), checked like files."""
        return cls(**{table: check_schema(spark.table(names[table]), schemas.TABLES[table], names[table]) for table in schemas.TABLES})
