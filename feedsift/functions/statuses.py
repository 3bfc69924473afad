"""Parse timeline page bodies and convert their statuses to posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.columns import let
from feedsift.functions.text import flatten_newlines, strip_markup

STATUS_FIELDS = "id: string, created_at: string, content: string, url: string, account: struct<username: string>"

# A status must exceed this length after markup is stripped; shorter ones carry too little information.
MIN_CHARS = 30

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON numbers that the parser would reformat: those with a fraction or exponent, and negative zero.
_DECIMAL = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+|-0)(?=\s*+[,}\]])"
)
_OTHER_TOKEN = rf'"(?:[^"\\]++|\\.)*+"|[\s,:\[\]{{}}]|(?!{_DECIMAL})[^\s,:\[\]{{}}"]++'


def _escape_decimals(json: Column, marker: Column) -> Column:
    """Wrap each decimal in a string tagged with `marker` so the parser preserves it verbatim."""
    replacement = F.concat(F.lit('$1"<'), marker, F.lit(' $2>"'))
    return F.regexp_replace(
        json, F.lit(rf"\G((?:{_OTHER_TOKEN})*+)({_DECIMAL})"), replacement
    )


def _unescape_decimals(statuses: Column, marker: Column) -> Column:
    """Reverse `_escape_decimals` in every field of the parsed statuses."""
    escape_pattern = F.concat(F.lit('"?<'), marker, F.lit(' ([^>]++)>"?'))

    def unescape_field(parent: Column, name: str) -> Column:
        return F.regexp_replace(parent[name], escape_pattern, F.lit("$1")).alias(name)

    def unescape_status(status: Column) -> Column:
        account = F.when(
            status["account"].isNotNull(),
            F.struct(unescape_field(status["account"], "username")),
        )
        fields = (
            unescape_field(status, name)
            for name in ("id", "created_at", "content", "url")
        )
        return F.struct(*fields, account.alias("account"))

    return F.transform(statuses, unescape_status)


def _extract_valid_statuses(parsed: Column, marker: Column) -> Column:
    """Return the first array in `parsed` if it contains only objects and precedes the end marker, else null."""
    statuses = F.get(parsed, 0)
    is_complete = F.get(F.get(parsed, 1), 0)["id"] == marker
    return F.when(
        is_complete & F.forall(statuses, lambda status: status.isNotNull()), statuses
    )


def parse_statuses(body: Column) -> Column:
    """Parse a body into statuses, returning null unless it is exactly one JSON array of objects.

    On its own, `from_json` accepts a single object and ignores anything after the first value. The
    body is therefore wrapped in an outer array and followed by an end marker, which the parser
    reaches only if the body is a single complete array.

    Non-string fields are returned as compact JSON text, with numbers preserved digit for digit.
    """

    def parse_page(page: Column) -> Column:
        marker = page["mark"]
        has_decimals = page["has_decimals"]
        wrapped = F.concat(F.lit("["), body, F.lit(',[{"id":"'), marker, F.lit('"}]]'))
        json = F.when(has_decimals, _escape_decimals(wrapped, marker)).otherwise(
            wrapped
        )
        parsed = F.from_json(
            json, f"array<array<struct<{STATUS_FIELDS}>>>", _STRICT_JSON_OPTIONS
        )
        statuses = let(parsed, lambda arrays: _extract_valid_statuses(arrays, marker))
        return let(
            statuses,
            lambda items: F.when(
                has_decimals, _unescape_decimals(items, marker)
            ).otherwise(items),
        )

    marker = F.xxhash64(body).cast("string").alias("mark")
    return let(
        F.struct(marker, body.rlike(rf"[:,\[]\s*+{_DECIMAL}").alias("has_decimals")),
        parse_page,
    )


def meets_min_length(plain_text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Check whether markup-free, untrimmed content is longer than `min_chars`. Returns false for null."""
    return F.coalesce(F.length(plain_text) > min_chars, F.lit(False))


def post_fields(status: Column, plain_text: Column) -> list[Column]:
    """Build the four post columns from a status and its markup-free content."""
    return [
        status["created_at"].alias("created_at"),
        status["account"]["username"].alias("username"),
        flatten_newlines(plain_text).alias("sentiment_text"),
        status["url"].alias("url"),
    ]


def extract_valid_posts(statuses: Column, min_chars: int = MIN_CHARS) -> Column:
    """Convert statuses longer than `min_chars` to posts, with `pos` as their index in the unfiltered array."""

    def index_and_strip(status: Column, pos: Column) -> Column:
        return F.struct(
            pos.alias("pos"),
            status.alias("status"),
            strip_markup(status["content"]).alias("stripped"),
        )

    valid_items = F.filter(
        F.transform(statuses, index_and_strip),
        lambda item: meets_min_length(item["stripped"], min_chars),
    )
    return F.transform(
        valid_items,
        lambda item: F.struct(
            item["pos"].alias("pos"), *post_fields(item["status"], item["stripped"])
        ),
    )
