"""Databases, tables and views in the session catalog, as thin SQL statements.

Tables are Parquet, managed or external (with a location). Plain Parquet tables do not
support in-place updates, so column drops and content changes rewrite the table to a
new location; see :mod:`granary.operators.maintenance`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.sources.files import materialize


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None,
                    comment: str | None = None, properties: dict | None = None) -> None:
    """Create a namespace (if missing) with an optional location, comment and properties."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_q(name)}"
    if comment:
        sql += f" COMMENT '{comment}'"
    if location:
        sql += f" LOCATION '{location}'"
    if properties:
        sql += " WITH DBPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(sql)


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a namespace with everything in it."""
    spark.sql(f"DROP DATABASE IF EXISTS {_q(name)} CASCADE")


def create_table(spark: SparkSession, name: str, schema: str, location: str | None = None,
                 replace: bool = True) -> None:
    """An empty typed Parquet table (replacing an existing one when asked)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {_q(name)} ({schema}) USING parquet{loc}")


def create_view(df: DataFrame, name: str, scope: str = "session") -> None:
    """A session or global temporary view of a DataFrame."""
    if scope == "global":
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)


def create_persistent_view(spark: SparkSession, name: str, query: str) -> None:
    """A catalog view defined by SQL over catalog tables or file paths."""
    spark.sql(f"CREATE OR REPLACE VIEW {_q(name)} AS {query}")


def table_over_files(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                     options: dict | None = None, schema: str | None = None) -> None:
    """Register files in place as a table (nothing is copied), with a declared ``schema`` if given."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    columns = f" ({schema})" if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)}{columns} USING {fmt}{opts} LOCATION '{path}'")


def describe(spark: SparkSession, table: str) -> DataFrame:
    """Columns and types of a table (name, type, comment)."""
    return spark.sql(f"DESCRIBE TABLE {_q(table)}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {_q(database)}")


def add_columns(spark: SparkSession, table: str, columns: str) -> None:
    """Add columns (DDL list) to a table's schema."""
    spark.sql(f"ALTER TABLE {_q(table)} ADD COLUMNS ({columns})")


def save_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Publish ``df`` as a catalog table, replacing an earlier one of that name.

    A managed table's files belong to the catalog and go with it; with a ``location`` the
    table is external, and its files stay there when it is dropped.
    """
    writer = df.write.mode("overwrite").format("parquet")
    (writer.option("path", location) if location else writer).saveAsTable(_q(name))


def load_table(df: DataFrame, name: str) -> DataFrame:
    """Empty the catalog table ``name`` and load ``df`` into it; the first load creates it.

    The rows are written to a staging table first, so that a failure while they are computed
    leaves the table as it was.
    """
    spark = df.sparkSession
    staged = materialize(spark, df, "staging")
    if spark.catalog.tableExists(name):
        spark.sql(f"TRUNCATE TABLE {_q(name)}")
        staged.select(spark.table(name).columns).write.insertInto(name)
    else:
        save_table(staged, name)
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").where("col_name = 'Location'")
    return rows.first()["data_type"]
