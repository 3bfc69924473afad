"""DuckDB reference SQL for the queries in `feedsift.queries.stance`."""

from __future__ import annotations

from feedsift.queries.common_sql import (
    CALLS_CTE,
    POST_TEXT,
    STANCE_COUNTS,
    labelled_ctes,
)

PROMPT = f"""'Analyze the post stance: ''Pro-Iran'', ''Anti-Iran'', or ''Neutral''. Return only the label.'
    || chr(10) || chr(10) || 'Post: ' || left({POST_TEXT}, 500)"""

DISTINCT_PROMPTS = f"""
    SELECT min(seq) AS first_seq, {PROMPT} AS prompt, count(*) AS n_posts,
        count(*) FILTER (length(sentiment_text) > 500) AS n_cut
    FROM posts GROUP BY prompt"""

CALL_LABELS = f"WITH {CALLS_CTE} SELECT call_id, stance_category FROM calls"

FAILED_CALLS = f"WITH {CALLS_CTE} SELECT call_id, run_id, error, stance_category FROM calls WHERE error IS NOT NULL"

FIRST_LABELS = (
    f"WITH {labelled_ctes()} SELECT seq, call_id, stance_category FROM labelled"
)

RETRIED_LABELS = f"""
    WITH {CALLS_CTE},
    histories AS (
        SELECT excerpt, list(stance_category ORDER BY called_at, call_id) AS labels FROM calls GROUP BY excerpt),
    settled AS (
        SELECT *, coalesce(list_position([l <> 'Retry_Needed' FOR l IN labels], true), len(labels)) AS used
        FROM histories)
    SELECT seq, coalesce(labels[1], 'Unknown') AS first_category, coalesce(labels[used], 'Unknown') AS stance_category,
        coalesce(used, 0)::BIGINT AS attempts
    FROM posts LEFT JOIN settled ON excerpt = left({POST_TEXT}, 500)"""

RUN_PACING = f"""
    WITH {CALLS_CTE},
    paced AS (
        SELECT run_id, error,
            called_at < lag(called_at + CASE WHEN error IS NULL THEN INTERVAL 4100 MILLISECONDS
                WHEN contains(error, '429') THEN INTERVAL 60 SECONDS ELSE INTERVAL 0 SECONDS END)
                OVER (PARTITION BY run_id ORDER BY called_at, call_id) AS too_soon,
            count(*) OVER (
                PARTITION BY run_id ORDER BY epoch_us(called_at) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
            ) AS in_next_minute
        FROM calls)
    SELECT run_id, count(*) AS n_calls, count(*) FILTER (contains(error, '429')) AS n_rate_limited,
        count(*) FILTER (too_soon) AS n_too_soon, max(in_next_minute) AS peak_per_minute,
        peak_per_minute > 15 AS over_limit
    FROM paced GROUP BY run_id"""

LABEL_CONFLICTS = f"""
    WITH {CALLS_CTE}
    SELECT *, CASE WHEN n_pro > greatest(n_anti, n_neutral) THEN 'Pro-Iran'
        WHEN n_anti > greatest(n_pro, n_neutral) THEN 'Anti-Iran'
        WHEN n_neutral > greatest(n_pro, n_anti) THEN 'Neutral' END AS majority
    FROM (SELECT excerpt, {STANCE_COUNTS} FROM calls GROUP BY excerpt)
    WHERE sign(n_pro) + sign(n_anti) + sign(n_neutral) >= 2"""
