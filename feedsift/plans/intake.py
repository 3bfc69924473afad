"""Validate and ingest incoming CSV files before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.sources.csv_reader import STATUS_ACCEPTED, CsvFolder, validate_contents
from feedsift.sources.scratch import materialize, temporary_workspace
from feedsift.sources.tables import TEXT_COLUMN


def validate_files(
    post_files: DataFrame, quarantine_path: str, text_column: str = TEXT_COLUMN
) -> DataFrame:
    """Return the validation `verdict` for each file in `post_files`, with `n_records` for accepted files.

    Rejected files are written, with their full content and verdict, to a new Parquet table at `quarantine_path`.
    """
    is_rejected = F.col("verdict") != STATUS_ACCEPTED
    validated_df = materialize(
        validate_contents(post_files, "content", text_column).select(
            "file_id",
            "file_name",
            "verdict",
            "n_records",
            F.when(is_rejected, F.col("content")).alias("content"),
        )
    )
    validated_df.filter(is_rejected).drop("n_records").write.parquet(quarantine_path)
    return validated_df.drop("content")


def load_typed_table(
    spark: SparkSession, source: str, output: str, text_column: str = TEXT_COLUMN
) -> DataFrame:
    """Load the CSV files at `source` into one Parquet table at `<output>/records` and read it back.

    The table has one row per record and one typed column per header name. Rejected files do not fail
    the load; they are listed with their verdicts, as JSON Lines, in `<output>/rejected`.
    """
    with temporary_workspace(spark, "csv-records") as workspace:
        folder = CsvFolder(spark, source, text_column, workspace, exact_names=True)
        folder.rejected().write.json(f"{output}/rejected")
        folder.typed_records().write.parquet(f"{output}/records")
    return spark.read.parquet(f"{output}/records")
