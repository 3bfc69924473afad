"""DuckDB reference SQL for the queries in `feedsift.queries.refining`."""

from __future__ import annotations

from feedsift.queries.collection_sql import COLLECTED_CTES
from feedsift.queries.common_sql import (
    POST_COLUMNS,
    POST_TEXT,
    TRANSLATED_CTES,
    DEFAULT_CLEANED_CTES,
    labelled_ctes,
    languages,
    refined_ctes,
    texts,
    topic,
    remove_stop_words_cte,
)
from feedsift.queries.words_sql import SPELL_CORRECTED, lemmatized_cte

_LABELLED_COLUMNS = f"seq, {POST_COLUMNS}, {topic('sentiment_text')} AS subject_tag, stance_category, v AS final_text"

REFINED_POSTS = f"WITH {refined_ctes()} SELECT * FROM refined"

FULLY_REFINED_POSTS = f"""
    WITH {texts()}, {languages()}, {SPELL_CORRECTED}, {remove_stop_words_cte("spelled", "kept")}, {lemmatized_cte("kept")},
        {labelled_ctes()}
    SELECT {_LABELLED_COLUMNS}
    FROM labelled JOIN languages ON t = md5({POST_TEXT}) JOIN lemmatized USING (t) WHERE lang = 'en'"""

REFINED_TRANSLATED_POSTS = f"""
    WITH {TRANSLATED_CTES}, {texts("translated_posts")}, {DEFAULT_CLEANED_CTES}, {labelled_ctes("translated_posts")}
    SELECT {_LABELLED_COLUMNS} FROM labelled JOIN usually_cleaned ON t = md5({POST_TEXT})"""

REFINED_DOCUMENTS = f"""
    WITH {refined_ctes("documents", "text")} SELECT doc_id, text, source, n_chars, subject_tag, final_text FROM refined"""

REFINED_COLLECTED_POSTS = rf"""
    WITH {COLLECTED_CTES},
    exported AS (SELECT feed_id, post_no, nullif(COLUMNS('^({POST_COLUMNS.replace(", ", "|")})$'), '') AS '\0' FROM collected),
    {refined_ctes("exported")}
    SELECT feed_id, post_no, {POST_COLUMNS}, subject_tag, final_text FROM refined"""

REFINED_LATEST_VERSIONS = f"""
    WITH newest AS (FROM posts WHERE url <> '' QUALIFY seq = max(seq) OVER (PARTITION BY url)), {refined_ctes("newest")}
    SELECT url, seq, created_at, username, sentiment_text, subject_tag, final_text FROM refined"""
