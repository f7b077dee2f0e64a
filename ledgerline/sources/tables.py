"""Readers of the stored tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a folder of tables.

    Column pruning and filter pushdown reach the scan because every operator
    downstream is a DataFrame expression.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into parallel range reads.

    With a numeric ``partition_column`` and its bounds, each of the
    ``num_partitions`` tasks reads one range, so a large table is not pulled
    through a single connection; filters and selected columns are pushed to
    the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON documents (one per line) under a declared nested schema.

    Fields the schema does not name are ignored; a missing field is NULL.
    """
    return spark.read.schema(schema).json(path)


def create_table(spark: SparkSession, path: str, schema, partition_by: list[str] | None = None,
                 replace: bool = False) -> DataFrame:
    """Create an empty Parquet table at ``path``; replace it only if asked.

    Without ``replace`` an existing table is left as it is.
    """
    writer = spark.createDataFrame([], schema).write.mode("overwrite" if replace else "ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def with_defaults(df: DataFrame, schema, defaults: dict) -> DataFrame:
    """Shape ``df`` to ``schema``: columns it lacks take their default (or NULL),
    and every column is cast to the schema's type."""
    fields = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in fields])


def append_rows(df: DataFrame, path: str, schema, defaults: dict | None = None,
                partition_by: list[str] | None = None) -> None:
    """Append rows to a table of the given schema; columns the rows omit take their defaults."""
    writer = with_defaults(df, schema, defaults or {}).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def add_column_default(df: DataFrame, name: str, default, dtype: str | None = None) -> DataFrame:
    """Add column ``name`` holding ``default`` unless the table already has it."""
    if name in df.columns:
        return df
    value = F.lit(default)
    return df.withColumn(name, value.cast(dtype) if dtype else value)


def add_new_rows(df: DataFrame, key: str, fmt: str, options: dict) -> DataFrame:
    """Append the rows whose ``key`` the table lacks, so that a repeated load adds nothing; the table.

    ``fmt`` and ``options`` name the table as Spark's readers and writers
    take them (``jdbc`` with url and dbtable, ``parquet`` with path).  The
    table is created if it does not exist.  ``df`` must hold each key once.
    """
    spark = df.sparkSession
    append = lambda rows: rows.write.format(fmt).options(**options).mode("append").save()
    append(spark.createDataFrame([], df.schema))
    held = spark.read.format(fmt).options(**options).load().select(key)
    append(df.join(held, key, "left_anti"))
    return spark.read.format(fmt).options(**options).load()
