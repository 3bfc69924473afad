"""DuckDB reference SQL for the output tables of `feedsift.queries.streams` after all input has been processed.

The streaming collection and refine jobs produce the same tables as their batch equivalents.
"""

from __future__ import annotations

from feedsift.queries.collection_sql import PAGES_CTES
from feedsift.queries.common_sql import (
    CALLS_CTE,
    CREATED_AT_TIMESTAMP,
    POST_COLUMNS,
    POST_TEXT,
    STANCES,
    topic,
)

HOURLY_COLLECTION = f"""
    WITH {PAGES_CTES}
    SELECT instance, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_pages,
        count(*) FILTER (outcome IN ('error', 'malformed')) AS n_failed,
        count(*) FILTER (status_code = 429) AS n_rate_limited,
        sum(n_statuses)::BIGINT AS n_statuses, sum(n_kept)::BIGINT AS n_long_enough
    FROM counted_pages GROUP BY 1, 2"""

SLIDING_TOPIC_COUNTS = f"""
    SELECT hour_start - to_hours(earlier) AS window_start, subject_tag, count(*) AS n_posts
    FROM (
        SELECT date_trunc('hour', {CREATED_AT_TIMESTAMP}) AS hour_start, {topic("sentiment_text")} AS subject_tag,
            unnest(range(6)) AS earlier
        FROM (SELECT DISTINCT {POST_COLUMNS} FROM posts))
    WHERE hour_start IS NOT NULL GROUP BY 1, 2"""

LATEST_USABLE_LABELS = f"""
    WITH {CALLS_CTE}
    SELECT seq, call_id, called_at, stance_category
    FROM posts JOIN calls ON excerpt = left({POST_TEXT}, 500) WHERE stance_category IN {STANCES}
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY called_at DESC, call_id DESC) = 1"""
