"""Author profiles, mention graph ranking and quote thread resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import text_digest
from feedsift.functions.stance import ANTI, PRO, stance_counts
from feedsift.functions.text import coerce_text, mentions, extract_quoted_url
from feedsift.functions.times import parse_iso_timestamp
from feedsift.operators.graphs import find_roots, page_rank
from feedsift.operators.joins import LookupTable
from feedsift.sources.scratch import materialize
from feedsift.sources.tables import TEXT_COLUMN


def _count_stance_switches(posts: DataFrame) -> DataFrame:
    """Count how often each author switches between pro and anti, in chronological order.

    To avoid skew, range partitioning spreads a prolific author over evenly sized partitions. Switches
    are counted within each partition, then across the boundaries of adjacent partitions.
    """
    polar_posts = posts.filter(
        F.col("stance_category").isin(PRO, ANTI) & F.col("at").isNotNull()
    )
    polar_posts = polar_posts.select(
        "username", "at", "seq", (F.col("stance_category") == PRO).alias("side")
    )
    partition_window = Window.partitionBy("username", "stretch").orderBy("at", "seq")
    partition_stats = (
        polar_posts.repartitionByRange("username", "at", "seq")
        .withColumn("stretch", F.spark_partition_id())
        .withColumns(
            {
                "previous": F.lag("side").over(partition_window),
                "place": F.row_number().over(partition_window),
            }
        )
        .groupBy("username", "stretch")
        .agg(
            F.count_if(F.col("side") != F.col("previous")).alias("inner"),
            F.min_by("side", "place").alias("opening"),
            F.max_by("side", "place").alias("closing"),
        )
    )
    is_boundary_switch = F.col("opening") != F.lag("closing").over(
        Window.partitionBy("username").orderBy("stretch")
    )
    n_switches = F.sum("inner") + F.count_if("at_border")
    return (
        partition_stats.withColumn("at_border", is_boundary_switch)
        .groupBy("username")
        .agg(n_switches.alias("n_switches"))
    )


def build_author_profiles(labelled_posts: DataFrame) -> DataFrame:
    """Return each author's post, distinct text, stance and stance switch counts, and first and last post times."""
    posts = materialize(
        labelled_posts.filter(F.col("username").isNotNull()).select(
            "username",
            "seq",
            "stance_category",
            text_digest(F.col(TEXT_COLUMN)).alias("text"),
            parse_iso_timestamp(F.col("created_at")).alias("at"),
        )
    )
    profiles = posts.groupBy("username").agg(
        F.count("*").alias("n_posts"),
        F.count_distinct("text").alias("n_texts"),
        *stance_counts(F.col("stance_category")),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    return profiles.join(_count_stance_switches(posts), "username", "left").withColumn(
        "n_switches", F.zeroifnull("n_switches")
    )


def compute_mention_pagerank(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank `score` in the mention graph and its number of distinct mentioners."""
    edges = posts.select(
        F.lower("username").alias("source"),
        F.explode(mentions(F.col(TEXT_COLUMN))).alias("target"),
    )
    ranks = page_rank(edges.filter(F.col("source") != F.col("target")), iterations)
    return ranks.toDF("account", "n_mentioners", "score")


def resolve_quote_threads(posts: DataFrame) -> DataFrame:
    """Resolve each `url` to the `root_url` of its quote chain and its `depth` in that chain.

    Uses the latest text for each URL and follows only quotes of collected posts. A cycle has no root.
    """
    quoted_url = F.max_by(
        extract_quoted_url(coerce_text(F.col(TEXT_COLUMN))), "seq"
    ).alias("quoted")
    url_lookup = LookupTable(
        posts.filter(F.col("url") != "").groupBy("url").agg(quoted_url)
    )
    joined = url_lookup.join_to(
        url_lookup.rows, "quoted", names=["quoted", "quoted_by_parent"]
    )
    parent = F.when(F.col("quoted_by_parent").isNotNull(), F.col("quoted"))
    edges = joined.select(F.col("url").alias("node"), parent.alias("parent"))
    return find_roots(edges).toDF("url", "root_url", "depth")
