"""Readers for the monitor export tables.

Tables are Parquet, one per name, under a data directory. Only the columns a
job needs are selected, so Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "numerics_samples",
    "numerics_records",
    "subjects",
    "support_labels",
    "vitals_extract",
    "header_files",
    "signal_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "numerics_samples")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "numerics_records")


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects")


def support_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "support_labels")


def vitals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vitals_extract")


def header_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "header_files")


def signal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_files")
