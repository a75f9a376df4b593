"""Readers for the study's stored tables.

A study folder holds one Parquet table per input: ``regions``,
``object_listing``, ``fire_rows``, ``weather_docs`` and ``fetch_responses``.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid.sources.schemas import (
    FETCH_RESPONSE_COLUMNS,
    FIRE_ROW_COLUMNS,
    LISTING_COLUMNS,
    REGION_COLUMNS,
    WEATHER_DOC_COLUMNS,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_regions(spark: SparkSession, root: str) -> DataFrame:
    """Study regions: name, box text (longitude first) and weather point."""
    return read_table(spark, root, "regions", REGION_COLUMNS)


def read_object_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listing of stored objects: key, size and storage time."""
    return read_table(spark, root, "object_listing", LISTING_COLUMNS)


def read_fire_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw detection lines as the CSV reader returns them: all fields text."""
    return read_table(spark, root, "fire_rows", FIRE_ROW_COLUMNS)


def read_weather_docs(spark: SparkSession, root: str) -> DataFrame:
    """Stored weather documents in their nested form, one row per document."""
    return read_table(spark, root, "weather_docs", WEATHER_DOC_COLUMNS)


def read_fetch_responses(spark: SparkSession, root: str) -> DataFrame:
    """Log of download attempts: request, status, time and body."""
    return read_table(spark, root, "fetch_responses", FETCH_RESPONSE_COLUMNS)
