"""Extract the posts collected by each feed from a log of timeline pages.

A feed consumes its pages in order until a page is not 'ok' or its quota is reached. Both rules are
evaluated at page level, using blockwise running totals, before posts are exploded into rows. This
allows a feed of any length to be distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import floor_div
from feedsift.functions.statuses import MIN_CHARS, parse_statuses, extract_valid_posts
from feedsift.operators.ordering import with_running_aggregates
from feedsift.settings import BLOCK_ROWS

OK = "ok"
EMPTY = "empty"
ERROR = "error"
MALFORMED = "malformed"
FAILURE_OUTCOMES = (ERROR, MALFORMED)

# Maximum number of posts to collect for a feed that does not specify a quota.
DEFAULT_QUOTA = 2000
PAGE_KEY = ("feed_id", "page_no")

_HTTP_OK = 200

# A server's public hashtag timeline endpoint, including the page size.
_TIMELINE_URL_TEMPLATE = "https://%s/api/v1/timelines/tag/%s?limit=50"


def decode_rows(page_log: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Parse each response body in the page log and add derived columns. Unused columns are never computed.

    `outcome` is 'error' (not HTTP 200), 'malformed' (not a JSON array of objects), 'empty' or 'ok'.
    `statuses` holds all `n_statuses` statuses, and `posts` the `n_kept` that meet the minimum length.
    `next_max_id` is the ID of the last status, used as the pagination cursor for the next request.
    """
    is_http_ok = F.col("status_code").eqNullSafe(_HTTP_OK)
    statuses = F.col("statuses")
    outcome = (
        F.when(~is_http_ok, ERROR)
        .when(statuses.isNull(), MALFORMED)
        .when(F.array_size(statuses) == 0, EMPTY)
    )
    return (
        page_log.withColumn(
            "statuses", F.when(is_http_ok, parse_statuses(F.col("body")))
        )
        .withColumns(
            {
                "outcome": outcome.otherwise(OK),
                "n_statuses": F.zeroifnull(F.array_size(statuses)),
                "next_max_id": F.try_element_at(statuses, F.lit(-1))["id"],
                "posts": extract_valid_posts(statuses, min_chars),
            }
        )
        .withColumn("n_kept", F.zeroifnull(F.array_size("posts")))
    )


def deduplicate_pages(
    page_log: DataFrame, *columns: str | Column, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return one row per page, with the page key and the selected columns from `decode_rows`.

    Bodies are decoded before the shuffle, and duplicates are merged both before and after it. The
    columns are packed into one struct so all consumers reuse the shuffle and no body is decoded twice.
    """
    pages = decode_rows(page_log, min_chars).select(
        *PAGE_KEY, F.struct(*columns).alias("page")
    )
    return (
        pages.groupBy(*PAGE_KEY)
        .agg(F.first("page").alias("page"))
        .select(*PAGE_KEY, "page.*")
    )


def explode_statuses(page_log: DataFrame) -> DataFrame:
    """Return one row per `status` of each 'ok' page, with the page key and its position `pos` on the page."""
    return deduplicate_pages(page_log, "statuses").select(
        *PAGE_KEY, F.posexplode("statuses").alias("pos", "status")
    )


def page_block(pages: DataFrame) -> Column:
    """Return a block index that splits each feed into ranges of at most `BLOCK_ROWS` pages."""
    return floor_div(F.col("page_no").cast("long"), BLOCK_ROWS.of(pages.sparkSession))


def with_prior_page_aggregates(
    pages: DataFrame,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    per_feed: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima over each feed's preceding pages, plus the columns of `per_feed`."""
    return with_running_aggregates(
        pages, ["feed_id"], F.col("page_no"), page_block(pages), sums, maxima, per_feed
    )


def _effective_quota() -> Column:
    return F.greatest(F.coalesce("quota", F.lit(DEFAULT_QUOTA)), F.lit(0)).cast("long")


def allocate_quota(
    pages: DataFrame, feeds: DataFrame, resume: bool = False
) -> DataFrame:
    """Apply the stop condition and quota to deduplicated pages with `outcome` and `n_kept` columns.

    Adds `quota`; `ends_feed`; `before_stop`, true for an 'ok' page before the feed stops;
    `n_earlier`, the post count of preceding pages; `take`, the number of posts to collect from the
    page; and `attempt`, the number of preceding failed pages plus one. With `resume`, failed pages
    are skipped and only an empty page ends the feed.
    """
    outcome = F.col("outcome")
    ends_feed = outcome == EMPTY if resume else outcome != OK
    running_sums = {
        "_stops": ends_feed.cast("int"),
        "_failures": outcome.isin(*FAILURE_OUTCOMES).cast("int"),
        "n_earlier": F.col("n_kept"),
    }
    before_stop = (outcome == OK) & (F.col("_stops") == 0)
    remaining_quota = F.greatest(F.col("quota") - F.col("n_earlier"), F.lit(0))
    output_columns = {
        "ends_feed": ends_feed,
        "before_stop": before_stop,
        "take": F.when(before_stop, F.least(remaining_quota, "n_kept"))
        .otherwise(0)
        .cast("int"),
        "attempt": (F.col("_failures") + 1).cast("int"),
    }
    totals_df = with_prior_page_aggregates(
        pages, running_sums, per_feed=feeds.select("feed_id", "quota")
    )
    return (
        totals_df.withColumn("quota", _effective_quota())
        .withColumns(output_columns)
        .drop("_stops", "_failures")
    )


def posts_within_quota() -> Column:
    """Slice a page's `posts` to the count assigned by `allocate_quota`."""
    return F.slice("posts", 1, F.col("take"))


def extract_collected_posts(
    page_log: DataFrame,
    feeds: DataFrame,
    *page_columns: str,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Return one row per collected post.

    Each row includes the page key, `page_columns`, the position `pos` on the page, and the 1-based
    `post_no` within the feed. Statuses are not deduplicated: one fetched twice is collected twice.
    """
    pages = deduplicate_pages(
        page_log, "outcome", "n_kept", "posts", *page_columns, min_chars=min_chars
    )
    return (
        allocate_quota(pages, feeds)
        .select(
            *PAGE_KEY,
            *page_columns,
            "n_earlier",
            F.posexplode(posts_within_quota()).alias("rank", "post"),
        )
        .select(
            *PAGE_KEY,
            *page_columns,
            (F.col("n_earlier") + F.col("rank") + 1).alias("post_no"),
            "post.*",
        )
    )


def _should_fetch() -> Column:
    """Check that the feed has neither stopped nor reached its quota. Requires `allocate_quota` columns."""
    return F.col("before_stop") & (F.col("n_earlier") < F.col("quota"))


def compute_page_progress(page_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the running post count (not capped by the quota) and next cursor for each page a feed needs."""
    pages = allocate_quota(
        deduplicate_pages(page_log, "outcome", "n_statuses", "n_kept", "next_max_id"),
        feeds,
    )
    running_count = (F.col("n_earlier") + F.col("n_kept")).alias("running_count")
    return pages.filter(_should_fetch()).select(
        *PAGE_KEY, "n_statuses", "n_kept", running_count, "next_max_id"
    )


def compute_feed_states(page_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each feed's number of pages used, final post count, next cursor and `state`.

    The state is 'quota' if the quota was reached, otherwise the outcome of the page that stopped
    the feed, or 'open' if it has not stopped.
    """
    fetched_page_no = F.when(_should_fetch(), F.col("page_no"))
    feed_stats = (
        allocate_quota(
            deduplicate_pages(page_log, "outcome", "n_kept", "next_max_id"), feeds
        )
        .groupBy("feed_id")
        .agg(
            F.count(fetched_page_no).alias("n_pages"),
            F.sum("take").alias("final_count"),
            F.max_by("next_max_id", fetched_page_no).alias("next_max_id"),
            F.min_by("outcome", F.when(F.col("outcome") != OK, F.col("page_no"))).alias(
                "stop"
            ),
        )
    )
    final_count = F.zeroifnull("final_count")
    state = F.when(final_count == _effective_quota(), "quota").otherwise(
        F.coalesce("stop", F.lit("open"))
    )
    return feed_stats.join(feeds.select("feed_id", "quota"), "feed_id", "full").select(
        "feed_id",
        F.zeroifnull("n_pages").alias("n_pages"),
        final_count.alias("final_count"),
        "next_max_id",
        state.alias("state"),
    )


def build_next_requests(page_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build the next request for each feed in `feeds` that can still collect posts.

    Returns the `page_no` to log it under, its `url`, and `posts_wanted`. Failed requests are retried.
    A feed is finished once it reaches its quota, returns an empty page, or receives no cursor.
    """
    ok_page = F.when(F.col("outcome") == OK, F.struct("page_no", "next_max_id"))
    feed_stats = (
        deduplicate_pages(page_log, "outcome", "n_kept", "next_max_id")
        .groupBy("feed_id")
        .agg(
            F.max("page_no").alias("last_no"),
            F.sum("n_kept").alias("gathered"),
            F.bool_or(F.col("outcome") == EMPTY).alias("exhausted"),
            F.max(ok_page).alias("last_good"),
        )
    )
    cursor = F.col("last_good.next_max_id")
    base_url = F.format_string(
        _TIMELINE_URL_TEMPLATE, "instance", F.url_encode("hashtag")
    )
    remaining_quota = _effective_quota() - F.zeroifnull("gathered")
    has_next_page = ~F.col("exhausted").eqNullSafe(True) & (
        F.col("last_good").isNull() | (cursor != "")
    )
    return (
        feeds.join(feed_stats, "feed_id", "left")
        .filter(has_next_page & (remaining_quota > 0))
        .select(
            "feed_id",
            F.zeroifnull(F.col("last_no").cast("long") + 1).alias("page_no"),
            F.concat_ws("&max_id=", base_url, F.url_encode(cursor)).alias("url"),
            remaining_quota.alias("posts_wanted"),
        )
    )
