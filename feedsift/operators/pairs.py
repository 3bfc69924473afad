"""Pairwise co-occurrence counts for items in the same set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import LookupTable
from feedsift.operators.ordering import force_repartition
from feedsift.settings import TILE_SIZE
from feedsift.sources.scratch import materialize_with_metrics


def _build_pair_tiles(
    item_sets: DataFrame, tile_size: int, any_large: bool
) -> DataFrame:
    """Split the upper triangle of each set's pair matrix into tiles of `firsts` by `seconds`."""

    def explode_tile_starts(size: Column) -> Column:
        return F.explode(F.sequence(F.lit(1), size, F.lit(tile_size)))

    def repartition_if_large(df: DataFrame) -> DataFrame:
        return force_repartition(df) if any_large else df

    tile_rows = item_sets.withColumn("start", explode_tile_starts(F.size("items")))
    tile_rows = tile_rows.withColumn(
        "items", F.slice("items", F.col("start"), F.size("items"))
    )
    tiles = repartition_if_large(tile_rows).withColumn(
        "start", explode_tile_starts(F.size("items"))
    )
    tiles = tiles.withColumns(
        {
            "firsts": F.slice("items", 1, tile_size),
            "seconds": F.slice("items", F.col("start"), tile_size),
        }
    )
    return repartition_if_large(tiles.drop("items", "start"))


def count_cooccurrences(
    df: DataFrame, items: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count co-occurrences in the array column `items` within each `by` group.

    Returns each pair `a` < `b` that shares a row, with the number of rows containing both items
    (`n_both`) and each item (`n_a`, `n_b`).

    Only pairs that co-occur are generated. Identical sets are deduplicated and weighted first, so
    their pairs are generated once. Sets larger than `TILE_SIZE` are split across tasks.
    """
    item_sets, max_set_size = materialize_with_metrics(
        df.groupBy(*by, F.sort_array(F.array_distinct(items)).alias("items")).agg(
            F.count("*").alias("weight")
        ),
        F.max(F.array_size("items")),
    )
    tile_size = TILE_SIZE.of(df.sparkSession)
    pairs = (
        _build_pair_tiles(
            item_sets.filter(F.array_size("items") > 1),
            tile_size,
            any_large=max_set_size > tile_size,
        )
        .withColumn("a", F.explode("firsts"))
        .withColumn("b", F.explode("seconds"))
        .filter(F.col("a") < F.col("b"))
        .groupBy(*by, "a", "b")
        .agg(F.sum("weight").alias("n_both"))
    )
    item_counts = LookupTable(
        item_sets.withColumn("item", F.explode("items"))
        .groupBy(*by, "item")
        .agg(F.sum("weight").alias("n"))
    )
    for item_col in ("a", "b"):
        pairs = item_counts.join_to(
            pairs, [*by, item_col], names=[*by, item_col, f"n_{item_col}"], costly=True
        )
    return pairs.select(*by, "a", "b", "n_both", "n_a", "n_b")
