"""Document keys for joining results computed on narrow projections back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.operators.joins import LookupTable


def document_key(doc_id: str, *content_cols: str) -> Column:
    """Build a non-null key that sorts by id, with null ids last.

    A hash of `content_cols` distinguishes rows with a null or duplicate id.
    """
    hash_inputs = (
        expr for name in content_cols for expr in (named(name).isNull(), named(name))
    )
    return F.struct(
        named(doc_id).isNull().alias("no_id"),
        named(doc_id).alias("id"),
        F.xxhash64(*hash_inputs).alias("hash"),
    )


def join_unique_documents(
    docs: DataFrame, key: Column, results: DataFrame
) -> DataFrame:
    """Join each row of `results`, which is unique by `key`, to its document as the struct column `row`.

    `results.n_rows` is the number of documents with that key. The deduplication shuffle is skipped
    when there are no duplicates.
    """
    lookup = LookupTable(results, F.max("n_rows"))
    joined = lookup.join_to(
        docs.select(F.struct("*").alias("row"), key.alias("key")), "key", "inner"
    )
    return joined.dropDuplicates(["key"]) if lookup.measured[0] > 1 else joined
