"""Synthetic timeline pages for tests."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta


def make_post_text(name: str) -> str:
    return f"This is the post that we have called {name}"


def make_page(
    feed_id: int,
    page_no: int,
    names: str | list[str],
    status_code: int = 200,
    minute: int = 0,
    author: str = "ann",
) -> tuple:
    """Build a page log row with one valid status per name, using the name as the status ID and URL."""
    statuses = [
        {
            "id": name,
            "content": f"<p>{make_post_text(name)}</p>",
            "url": name,
            "account": {"username": author},
        }
        for name in names
    ]
    fetched_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minute)
    return (
        feed_id,
        page_no,
        f"s{feed_id}.example",
        "Tag",
        None,
        fetched_at,
        status_code,
        json.dumps(statuses),
    )
