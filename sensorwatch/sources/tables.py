"""Parquet tables of the plant deployment, read from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def reading_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_records")


def alert_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_records")


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def alert_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_rules")


def rule_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rule_sheets")
