"""DuckDB reference queries for `feedsift.queries.cleaning`."""

from __future__ import annotations

from feedsift.queries.common_sql import (
    CLEANED_CTES,
    EMOJI_CTES,
    POST_TEXT,
    TEXT_STEPS,
    apply_step_sql,
    apply_steps_sql,
    flatten_text_sql,
    lowercase_sql,
    texts,
    topic,
    remove_stop_words_cte,
)


def _single_step_query(step: str) -> str:
    return f"SELECT seq, {apply_step_sql(step, POST_TEXT)} AS cleaned FROM posts"


def _mapped_text_query(relation: str, ctes: str) -> str:
    return f"WITH {texts()}, {ctes} SELECT seq, v AS cleaned FROM posts JOIN {relation} ON t = md5({POST_TEXT})"


COERCED_TEXT = f"SELECT seq, {POST_TEXT} AS cleaned FROM posts"
FLATTENED_TEXT = f"SELECT seq, {flatten_text_sql(POST_TEXT)} AS cleaned FROM posts"
TEXT_WITH_EMOJI_NAMES = _mapped_text_query("emoji_named", EMOJI_CTES)
TEXT_WITHOUT_ARTIFACTS = _single_step_query("remove_artifacts")
TEXT_WITHOUT_URLS = _single_step_query("remove_urls")
TEXT_WITHOUT_HTML_TAGS = _single_step_query("remove_html_tags")
TEXT_WITHOUT_SOCIAL_TAGS = _single_step_query("remove_social_tags")
TEXT_WITHOUT_NUMBERS = _single_step_query("remove_numbers")
TEXT_WITHOUT_PUNCTUATION = _single_step_query("remove_punctuation")
TEXT_WITH_SINGLE_SPACES = _single_step_query("normalize_whitespace")
LOWER_CASE_TEXT = _single_step_query("lowercase")
TEXT_WITHOUT_STOP_WORDS = _mapped_text_query(
    "kept", remove_stop_words_cte("texts", "kept")
)

_LIGHT_STEPS = ("remove_urls", "remove_html_tags", "normalize_whitespace", "lowercase")
CLEANED_TEXTS = f"""
    WITH {texts()}, {CLEANED_CTES}
    SELECT seq, v AS final_text,
        {apply_steps_sql(_LIGHT_STEPS, POST_TEXT)} AS light_text,
        {lowercase_sql(POST_TEXT)} AS default_text
    FROM posts JOIN cleaned ON t = md5({POST_TEXT})"""

STABLE_TEXTS = f"""
    WITH RECURSIVE {texts()}, {CLEANED_CTES},
    passes AS (
        SELECT t, v, 0 AS n FROM cleaned
        UNION ALL
        SELECT t, again, n + 1 FROM (SELECT *, {apply_steps_sql(TEXT_STEPS, "v")} AS again FROM passes) WHERE again <> v)
    SELECT seq, arg_max(v, n) AS stable_text, max(n) AS extra_passes
    FROM posts JOIN passes ON t = md5({POST_TEXT}) GROUP BY seq"""

_STAGE_CTES = ", ".join(
    f"stage_{step_no} AS (SELECT t, {apply_step_sql(step, 'v')} AS v FROM stage_{step_no - 1})"
    for step_no, step in enumerate(TEXT_STEPS, start=2)
)
_STAGE_METRICS = " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, '{step}' AS step,
        count(*) FILTER (a.v <> b.v) AS n_changed, count(*) FILTER (a.v <> '' AND b.v = '') AS n_emptied,
        coalesce(sum(length(a.v)), 0)::BIGINT AS chars_in, coalesce(sum(length(b.v)), 0)::BIGINT AS chars_out
    FROM posts JOIN stage_{step_no - 1} a ON t = md5({POST_TEXT}) JOIN stage_{step_no} b USING (t)"""
    for step_no, step in enumerate(
        ("convert_emojis", *TEXT_STEPS, "remove_stopwords"), start=1
    )
)
STEP_IMPACT = f"""
    WITH {texts()}, {EMOJI_CTES}, stage_0 AS (FROM texts), stage_1 AS (FROM emoji_named), {_STAGE_CTES},
    {remove_stop_words_cte("stage_9", "stage_10")}
    {_STAGE_METRICS}"""

DAMAGED_WORDS = rf"""
    SELECT CASE WHEN found LIKE '%re:' THEN found ELSE rtrim(found, ':') END AS word, count(*) AS n_uses,
        {apply_step_sql("remove_artifacts", "word")} AS remains
    FROM (SELECT unnest(regexp_extract_all({lowercase_sql("sentiment_text")}, '\p{{L}}+:?')) AS found FROM posts)
    GROUP BY word HAVING remains NOT IN (word, '')"""

TOPICS = f"SELECT seq, {topic('sentiment_text')} AS subject_tag FROM posts"
