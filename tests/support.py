"""Helpers shared by the tests."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsift import settings
from feedsift.sources.tables import SCHEMAS, table_path

# Thresholds low enough to force every operator onto its large-data code path.
LARGE_DATA_SETTINGS = {
    settings.BROADCAST_BYTES.key: "-1",
    settings.INLINE_ENTRIES.key: "0",
    settings.WHOLE_FILE_BYTES.key: "0",
    settings.CHUNK_LINES.key: "3",
    settings.BLOCK_ROWS.key: "3",
    settings.TILE_SIZE.key: "2",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_posts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        "posts",
        ((seq, None, "ann", text, f"u{seq}") for seq, text in enumerate(texts)),
    )


def collect_sorted(df: DataFrame, column: str | Column, key: str = "seq") -> list:
    return [
        row[1]
        for row in sorted(df.select(key, column).collect(), key=lambda row: row[0])
    ]


def latest_export_dir(output_dir: str | Path) -> Path:
    return max(Path(output_dir).glob("export-*/_SUCCESS")).parent


def read_csv_rows(output_dir: str | Path) -> list[list[str]]:
    """Return the header and all records of the latest committed export, parsed with Python's csv module."""
    contents = (
        path.read_bytes().decode()
        for path in sorted(latest_export_dir(output_dir).glob("*.csv"))
    )
    rows_per_file = [
        list(csv.reader(io.StringIO(content, newline=""))) for content in contents
    ]
    assert all(rows[0] == rows_per_file[0][0] for rows in rows_per_file)
    return [
        rows_per_file[0][0],
        *(record for rows in rows_per_file for record in rows[1:]),
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(query).to_arrow_table()


def _table_to_multiset(table: pa.Table) -> Counter:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return Counter(zip(*(column.to_pylist() for column in columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison that accounts for duplicates."""
    return _table_to_multiset(df.toArrow())


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of shuffle records written by the plan of an already collected DataFrame."""

    def sum_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        children_total = sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )
        return children_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_records_written(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the DataFrame has exactly the columns and rows of the SQL query, and return the row count."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    actual_rows = collect_multiset(df)
    expected_rows = _table_to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {len(unexpected)}: {unexpected[:2]}; missing {len(missing)}: {missing[:2]}"
    return expected.num_rows
