"""Spark catalog registration and SQL access for warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ordermill.operators.frames import union_by_name
from ordermill.schemas import NOW
from ordermill.sources.files import FileSystem
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse

LAYERS = ("raw", "staging", "prod")


def get_declared_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the tables to register in the catalog, keyed by ``layer.name``."""
    return {
        "raw.orders_events": warehouse.events,
        "prod.customers": warehouse.customers,
        "prod.inventory": warehouse.inventory,
        "prod.orders": warehouse.orders,
        "prod.sales": warehouse.sales,
    }


def set_up_catalog(warehouse: Warehouse, prefix: str = "") -> None:
    """Create each layer's database (named ``prefix`` + layer) and typed tables if they do not exist.

    Once a table is registered, committed writes are immediately visible in the catalog. This function is idempotent.
    """
    spark = warehouse.spark
    root = FileSystem(spark, warehouse.root).absolute(warehouse.root)
    for layer in LAYERS:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": prefix + layer, "folder": f"{root}/{layer}"},
        )
    for name, table in get_declared_tables(warehouse).items():
        parameters = {"name": prefix + name, "folder": table.create()}
        if not spark.catalog.tableExists(prefix + name):
            columns_ddl = ", ".join(map(_column_definition, table.schema))
            spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) "
                "USING parquet OPTIONS (recursiveFileLookup true) LOCATION :folder",
                parameters,
            )
        table.register(prefix + name)


def list_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """List the catalog tables in each layer with their column names and row counts."""

    def describe_table(layer: str, name: str) -> DataFrame:
        df = spark.table(f"{prefix}{layer}.{name}")
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(",".join(df.columns).lower()).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return union_by_name(
        describe_table(layer, table.tableName)
        for layer in LAYERS
        for table in spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": prefix + layer}
        ).collect()
        if not table.isTemporary
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL statement against them.

    ``parameters`` are bound to ``:name`` markers as values and never parsed as SQL. SQL errors propagate to the caller.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, dict(parameters or {}))


def _column_definition(column: StructField) -> str:
    max_length = column.metadata.get("max_length")
    default = column.metadata.get("default")
    ddl_parts = [
        column.name,
        f"VARCHAR({max_length})" if max_length else column.dataType.simpleString(),
    ]
    if not column.nullable:
        ddl_parts.append("NOT NULL")
    if default is not None:
        ddl_parts += [
            "DEFAULT",
            (
                "convert_timezone('UTC', localtimestamp())"
                if default == NOW
                else str(default)
            ),
        ]
    return " ".join(ddl_parts)
