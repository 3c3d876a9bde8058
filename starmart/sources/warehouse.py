"""A warehouse as a folder of typed Parquet tables, optionally registered in the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_tables(spark: SparkSession, folder: str, database: str, schemas: Mapping[str, str]) -> None:
    """Make ``database`` show the tables in ``folder``, each with its schema (name to DDL).

    Tables it lacks are created; those it has are pointed at ``folder``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}/_database'")
    for name, ddl in schemas.items():
        table, location = f"`{database}`.`{name}`", f"{folder}/{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}
