"""Shared SQL fragments for the DuckDB reference queries that the Spark queries are tested against.

The reference queries favour simplicity over scalability and share no code with the Spark jobs.
Text transformations are common table expressions (CTEs) that map the MD5 hash `t` of each
distinct text to a result `v`.
"""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_CHARS = r"\p{L}\p{N}_"
URL_PATTERN = rf"(?:https?://|www\.)[^{WHITESPACE_CHARS}]+"

POST_COLUMNS = "created_at, username, sentiment_text, url"
POST_TEXT = "coalesce(sentiment_text, 'nan')"
STANCES = "('Pro-Iran', 'Anti-Iran', 'Neutral')"
STANCE_COUNTS = """
    count(*) FILTER (stance_category = 'Pro-Iran') AS n_pro,
    count(*) FILTER (stance_category = 'Anti-Iran') AS n_anti,
    count(*) FILTER (stance_category = 'Neutral') AS n_neutral"""

REMOVAL_PATTERNS = {
    "remove_artifacts": "&[qQ][uU][oO][tT];|[qQ][uU][oO][tT]|[rR][eE]:",
    "remove_urls": URL_PATTERN,
    "remove_html_tags": r"<[^\n]*?>",
    "remove_social_tags": f"[@#][{WORD_CHARS}]+",
    "remove_numbers": r"\p{Nd}+",
    "remove_punctuation": f"[^{WORD_CHARS}{WHITESPACE_CHARS}]",
}
TEXT_STEPS = (*REMOVAL_PATTERNS, "normalize_whitespace", "lowercase")

CREATED_AT_TIMESTAMP = r"""CASE WHEN regexp_full_match(created_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)') AND created_at >= '0001'
    THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END"""

CALL_LABEL = """CASE WHEN contains(error, '429') THEN 'Retry_Needed' WHEN error IS NOT NULL THEN 'Unknown'
    ELSE CASE lower(regexp_extract(response, '(?i)anti-iran|pro-iran|neutral'))
        WHEN 'anti-iran' THEN 'Anti-Iran' WHEN 'pro-iran' THEN 'Pro-Iran' WHEN 'neutral' THEN 'Neutral'
        ELSE 'Unknown' END END AS stance_category"""
CALLS_CTE = f"""calls AS (
    SELECT DISTINCT call_id, run_id, make_timestamp(epoch_us(called_at)) AS called_at, excerpt, error, {CALL_LABEL}
    FROM stance_log)"""


def lowercase_sql(text: str) -> str:
    """Build a Unicode lowercase expression, adding the two special-case mappings that DuckDB's `lower` lacks."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g'))"


def apply_step_sql(step: str, text: str) -> str:
    if step == "lowercase":
        return lowercase_sql(text)
    if step == "normalize_whitespace":
        return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
    return f"regexp_replace({text}, '{REMOVAL_PATTERNS[step]}', '', 'g')"


def apply_steps_sql(steps: tuple[str, ...], text: str) -> str:
    for step in steps:
        text = apply_step_sql(step, text)
    return text


def flatten_text_sql(text: str) -> str:
    return rf"regexp_replace(replace({text}, chr(10), ' '), '\A[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+\z', '', 'g')"


def topic(text: str) -> str:
    return f"""CASE WHEN regexp_matches({lowercase_sql(text)}, 'protest|embassy|rally') THEN 'Protest/Activism'
        WHEN regexp_matches({lowercase_sql(text)}, 'drone|missile|attack') THEN 'Military Action'
        ELSE 'General Conflict' END"""


def posexplode_sql(source: str, list_expr: str) -> str:
    """Build a subquery that explodes a list into rows of `t`, `item` and zero-based `pos`."""
    return f"""(SELECT t, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
        FROM (SELECT t, {list_expr} AS items FROM {source}))"""


def concat_items_sql(source: str, items: str, separator: str = " ") -> str:
    """Build a subquery that concatenates `items` in order for each `t` in `source`, or gives '' if there are none."""
    return f"""(SELECT t, coalesce(string_agg(item, '{separator}' ORDER BY pos), '') AS v
        FROM {source} LEFT JOIN {items} USING (t) GROUP BY t)"""


def texts(table: str = "posts", text: str = POST_TEXT, name: str = "texts") -> str:
    """Build a CTE of a table's distinct texts, with the hash as key `t` and the original text as `v`."""
    return f"{name} AS (SELECT DISTINCT md5({text}) AS t, {text} AS v FROM {table})"


def languages(source: str = "texts", name: str = "languages") -> str:
    words = posexplode_sql(
        source, rf"regexp_extract_all({lowercase_sql('v')}, '\p{{L}}+')"
    )
    return f"""{name} AS (
        SELECT t, coalesce(lang, 'unknown') AS lang, coalesce(score, 0)::BIGINT AS score
        FROM {source} LEFT JOIN (
            SELECT t, lang, sum(weight) AS score FROM {words} JOIN stop_words ON word = item GROUP BY t, lang
            QUALIFY row_number() OVER (PARTITION BY t ORDER BY score DESC, lang) = 1) USING (t))"""


def remove_stop_words_cte(source: str, name: str) -> str:
    tokens = posexplode_sql(source, f"regexp_extract_all(v, '[^{WHITESPACE_CHARS}]+')")
    filtered_tokens = f"(FROM {tokens} WHERE {lowercase_sql('item')} NOT IN (SELECT word FROM stop_words WHERE lang = 'en'))"
    return f"{name} AS {concat_items_sql(source, filtered_tokens)}"


_EMOJI_SEQUENCES = """(
    SELECT concat_ws('|', string_agg(regexp_escape(emoji), '|' ORDER BY length(emoji) DESC), '(?s:.)')
    FROM emoji_names WHERE length(emoji) > 1)"""
_NAMED_SEGMENTS = (
    "(SELECT t, pos, coalesce(':' || name || ':', item) AS item FROM emoji_segments)"
)
EMOJI_CTES = f"""
    emoji_segments AS (
        FROM {posexplode_sql("texts", f"regexp_extract_all(v, {_EMOJI_SEQUENCES})")} LEFT JOIN emoji_names ON emoji = item),
    emoji_named AS {concat_items_sql("texts", _NAMED_SEGMENTS, "")}"""

CLEANED_CTES = f"{EMOJI_CTES}, cleaned AS (SELECT t, {apply_steps_sql(TEXT_STEPS, 'v')} AS v FROM emoji_named)"
DEFAULT_CLEANED_CTES = (
    f"{CLEANED_CTES}, {remove_stop_words_cte('cleaned', 'usually_cleaned')}"
)


def refined_ctes(table: str = "posts", column: str = "sentiment_text") -> str:
    """Build the CTEs for `refined`: a table's English rows with `subject_tag` and `final_text` added."""
    text = f"coalesce({column}, 'nan')"
    return f"""{texts(table, text)}, {languages()}, {DEFAULT_CLEANED_CTES},
        refined AS (
            SELECT source_rows.*, {topic(column)} AS subject_tag, v AS final_text
            FROM {table} AS source_rows JOIN languages ON t = md5({text}) JOIN usually_cleaned USING (t)
            WHERE languages.lang = 'en')"""


def labelled_ctes(table: str = "posts") -> str:
    """Build the CTEs for `labelled`: each row with the `call_id` and `stance_category` of its first call."""
    return f"""{CALLS_CTE},
        labelled AS (
            SELECT {table}.*, call_id, coalesce(stance_category, 'Unknown') AS stance_category
            FROM {table} LEFT JOIN (
                FROM calls QUALIFY row_number() OVER (PARTITION BY excerpt ORDER BY called_at, call_id) = 1
            ) ON excerpt = left({POST_TEXT}, 500))"""


DETECTED_CTES = f"""{texts(name="originals")}, {languages("originals", "original_languages")},
    detected AS (SELECT posts.*, lang, score FROM posts JOIN original_languages ON t = md5({POST_TEXT}))"""

TRANSLATED_CTES = f"""{DETECTED_CTES},
    successes AS (
        FROM translation_log WHERE error IS NULL AND translated IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_text ORDER BY called_at DESC, call_id DESC) = 1),
    translated_posts AS (
        SELECT seq, created_at, username, url, lang, {POST_TEXT} AS original,
            lang <> 'en' AND translated IS NOT NULL AS was_translated,
            CASE WHEN was_translated THEN translated ELSE sentiment_text END AS sentiment_text
        FROM detected LEFT JOIN successes ON source_text = {POST_TEXT})"""
