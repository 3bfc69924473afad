"""Collection quality reports: status yield, pagination cursor consistency and instance overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.operators.graphs import traverse_paths
from feedsift.operators.pairs import count_cooccurrences
from feedsift.operators.timeline import (
    OK,
    PAGE_KEY,
    allocate_quota,
    extract_collected_posts,
    decode_rows,
    deduplicate_pages,
    page_block,
    with_prior_page_aggregates,
)
from feedsift.sources.scratch import materialize


def compute_hashtag_yield(page_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count each hashtag's statuses by outcome: dropped after the feed stopped, too short, collected or over quota."""
    columns = [
        F.lower("hashtag").alias("hashtag"),
        "outcome",
        "n_statuses",
        "n_kept",
        F.col("posts.url").alias("urls"),
    ]
    pages = allocate_quota(deduplicate_pages(page_log, *columns), feeds)
    before_stop = F.col("before_stop")
    n_statuses = F.col("n_statuses")
    n_kept = F.col("n_kept")
    n_collected = F.col("take")
    page_metrics = {
        "n_pages": F.lit(1),
        "n_statuses": n_statuses,
        "n_after_stop": F.when(~before_stop, n_statuses),
        "n_short": F.when(before_stop, n_statuses - n_kept),
        "n_collected": n_collected,
        "n_over_quota": F.when(before_stop, n_kept - n_collected),
    }
    # Explode to one row per collected URL. Sum page metrics on the first row only to avoid double counting.
    exploded = pages.select(
        "*", F.posexplode_outer(F.slice("urls", 1, n_collected)).alias("at", "url")
    )
    is_first = F.zeroifnull("at") == 0
    return exploded.groupBy("hashtag").agg(
        F.count_distinct("feed_id").alias("n_feeds"),
        *(
            F.zeroifnull(F.sum(F.when(is_first, value))).alias(name)
            for name, value in page_metrics.items()
        ),
        F.count_distinct("url").alias("n_urls"),
    )


def audit_cursors(page_log: DataFrame) -> DataFrame:
    """Report each page's expected cursor, `verdict` ('gap', 'mismatch' or 'ok') and count of previously seen statuses."""
    status_ids = F.array_compact("statuses.id").alias("ids")
    pages = deduplicate_pages(page_log, "max_id", "outcome", "next_max_id", status_ids)
    new_status_counts = (
        pages.select(*PAGE_KEY, F.explode_outer("ids").alias("id"))
        .groupBy(*PAGE_KEY, "id")
        .agg(F.count("id").alias("uses"))
        .groupBy("feed_id", "id")
        .agg(
            F.min("page_no").alias("page_no"), F.min_by("uses", "page_no").alias("uses")
        )
        .groupBy(*PAGE_KEY)
        .agg(F.sum("uses").alias("n_new"))
    )
    prior_page_maxima = {
        "previous_no": F.col("page_no").cast("long"),
        "last_good": F.when(F.col("outcome") == OK, F.struct("page_no", "next_max_id")),
    }
    expected_cursor = F.col("last_good.next_max_id")
    verdict = (
        F.when(F.col("page_no") != F.zeroifnull(F.col("previous_no") + 1), "gap")
        .when(~F.col("max_id").eqNullSafe(expected_cursor), "mismatch")
        .otherwise("ok")
    )
    return (
        with_prior_page_aggregates(
            pages.withColumn("n_ids", F.array_size("ids")), maxima=prior_page_maxima
        )
        .join(new_status_counts, list(PAGE_KEY), "left")
        .select(
            *PAGE_KEY,
            expected_cursor.alias("expected_max_id"),
            verdict.alias("verdict"),
            (F.zeroifnull("n_ids") - F.zeroifnull("n_new")).alias("n_repeated"),
        )
    )


def _group_pages_into_runs(page_log: DataFrame) -> DataFrame:
    """Return the first 'ok' page for each cursor, with `run` set to the first page number of its run.

    A run is a sequence of consecutively numbered pages in which each page's only predecessor is the
    previous page, so a traversal can enter the run only at its start.
    """
    ok_page = F.when(
        F.col("outcome") == OK, F.struct("fetched_at", "page_no", "next_max_id")
    )
    pages = (
        decode_rows(page_log)
        .groupBy("feed_id", "max_id")
        .agg(F.min(ok_page).alias("page"))
        .filter(F.col("page").isNotNull())
        .select("feed_id", "max_id", "page.page_no", "page.next_max_id")
    )
    predecessors = pages.groupBy("feed_id", F.col("next_max_id").alias("max_id")).agg(
        F.when(F.count("*") == 1, F.min("page_no").cast("long")).alias(
            "only_predecessor"
        )
    )
    block_window = Window.partitionBy("feed_id", page_block(pages)).orderBy("page_no")
    continues_run = (F.col("only_predecessor") + 1).eqNullSafe(F.col("page_no")) & (
        F.row_number().over(block_window) > 1
    )
    return (
        pages.join(predecessors, ["feed_id", "max_id"], "left")
        .withColumn("starts_run", F.when(~continues_run, F.col("page_no")))
        .select(
            *PAGE_KEY,
            "max_id",
            "next_max_id",
            F.max("starts_run").over(block_window).alias("run"),
        )
    )


def follow_cursors(page_log: DataFrame) -> DataFrame:
    """Traverse each feed's cursor chain from its first request and return the visited pages, numbered by `step`.

    Page numbers are not trusted. They are used only to shorten the traversal where the cursors confirm them.
    """
    pages = materialize(_group_pages_into_runs(page_log))
    runs = pages.groupBy("feed_id", "run").agg(
        F.min_by("max_id", "page_no").alias("entry"),
        F.max_by("next_max_id", "page_no").alias("exit"),
        F.count("*").alias("length"),
    )
    edges = materialize(
        runs.select(
            "feed_id",
            "run",
            "length",
            F.concat_ws(":", "feed_id", "entry").alias("node"),
            F.concat("feed_id", F.lit(":"), "exit").alias("next"),
            F.col("entry").isNull().alias("is_start"),
        )
    )
    offsets = (
        traverse_paths(edges).join(edges, "node").select("feed_id", "run", "offset")
    )
    step = F.col("offset") + F.col("page_no") - F.col("run")
    return pages.join(offsets, ["feed_id", "run"]).select(
        "feed_id", step.alias("step"), "page_no", "next_max_id"
    )


def compute_instance_overlap(page_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity (`overlap`) of post URLs for each pair of instances that share posts for a hashtag."""
    posts = extract_collected_posts(page_log, feeds, "instance", "hashtag").filter(
        F.col("url") != ""
    )
    # Each collected set is far smaller than the result, which has a row for every pair of instances in the set.
    instances_by_url = posts.groupBy(F.lower("hashtag").alias("hashtag"), "url").agg(
        F.collect_set("instance").alias("servers")
    )
    pairs = count_cooccurrences(instances_by_url, F.col("servers"), by=["hashtag"])
    return pairs.select(
        "hashtag",
        F.col("a").alias("instance_a"),
        F.col("b").alias("instance_b"),
        "n_a",
        "n_b",
        F.col("n_both").alias("n_shared"),
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias(
            "overlap"
        ),
    )
