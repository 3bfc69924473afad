"""DuckDB reference queries for the expected contents of the `feedsift.queries.files` exports."""

from __future__ import annotations

from feedsift.queries.common_sql import refined_ctes


def _export_query(relation: str) -> str:
    return rf"""SELECT row_number() OVER (ORDER BY seq) AS row_no, nullif(COLUMNS(* EXCLUDE (seq)), '') AS '\0'
        FROM {relation}"""


EXPORTED_POSTS = _export_query("posts")

EXPORTED_REFINED_POSTS = f"WITH {refined_ctes()} {_export_query('refined')}"
