"""Queries that read and write CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators.lexicons import Lexicons
from feedsift.plans import refine
from feedsift.plans.intake import validate_files, load_typed_table
from feedsift.sources.csv_export import read_numbered_export, write_csv
from feedsift.sources.csv_reader import CsvFolder
from feedsift.sources.csv_types import unpivot_typed_cells
from feedsift.sources.landing import land_files, parse_landed_file_id
from feedsift.sources.scratch import new_scratch_path
from feedsift.sources.tables import POST_COLUMNS, read_repartitioned, read_table


def _land_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "incoming")
    land_files(read_repartitioned(spark, data_dir, "post_files"), landing_dir)
    return landing_dir


def _key_by_file(records: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` keyed by file ID and row number. Columns missing from every file are null."""
    value_cols = (
        (
            F.col(name)
            if name in records.columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in columns
    )
    file_id = parse_landed_file_id(F.col("_path"))
    return records.select(
        file_id.alias("file_id"), F.col("_row_no").alias("row_no"), *value_cols
    )


def _read_export(spark: SparkSession, export_dir: str, *columns: str) -> DataFrame:
    return read_numbered_export(
        spark, export_dir, ", ".join(f"{name} string" for name in columns)
    )


def csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming CSV file, quarantine invalid ones and report the rejection reason."""
    return validate_files(
        read_repartitioned(spark, data_dir, "post_files"),
        new_scratch_path(spark, "bad-files"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the incoming files and read the valid ones into one posts table, numbered in record order."""
    return _key_by_file(
        CsvFolder(spark, _land_files(spark, data_dir)).records(POST_COLUMNS),
        *POST_COLUMNS,
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the incoming files, load them into one table with an inferred schema and unpivot its values."""
    cells = unpivot_typed_cells(
        load_typed_table(
            spark,
            _land_files(spark, data_dir),
            new_scratch_path(spark, "typed-records"),
        )
    )
    return _key_by_file(cells, *cells.columns[2:])


def refine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the incoming files with default options: keep English rows and lowercase the text."""
    input_dir = _land_files(spark, data_dir)
    output_dir = new_scratch_path(spark, "refined")
    refined = refine.refine_files(
        spark,
        input_dir,
        output_dir,
        refine.RefineOptions(),
        Lexicons.from_folder(spark, data_dir),
    )
    return _key_by_file(refined, *POST_COLUMNS, "final_text")


def posts_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts to sorted CSV files and read the records back."""
    posts = read_table(spark, data_dir, "posts")
    export_dir = new_scratch_path(spark, "export")
    if not write_csv(
        posts, export_dir, POST_COLUMNS, order_by=["seq"], skip_if_empty=True
    ):
        return posts.withColumnRenamed("seq", "row_no")
    return _read_export(spark, export_dir, *POST_COLUMNS)


def refined_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the refined posts to sorted CSV files and read the records back."""
    posts = read_repartitioned(spark, data_dir, "posts")
    export_dir = new_scratch_path(spark, "export")
    refine.refine_to_csv(
        posts, export_dir, refine.DEFAULT_OPTIONS, Lexicons.from_folder(spark, data_dir)
    )
    return _read_export(spark, export_dir, *POST_COLUMNS, "subject_tag", "final_text")
