"""Text cleaning rules, and extraction of words, links and tags.

Character classes are written explicitly because Java's `\\w`, `\\s` and `\\d` match ASCII only. Every
pattern runs in linear time on any input. Some list the common ASCII case first or use a lookahead
on the first character; these are purely performance optimizations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder used for null text during cleaning, translation and labelling.
MISSING_TEXT = "nan"

SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
NOT_SPACE = f"[!-~[^{SPACE}]]"
WORD = r"\p{L}\p{N}_"
# Java lookbehind matches whole code points only if the pattern contains a character above U+FFFF.
WORD_LOOKBEHIND = WORD + "\N{MATHEMATICAL BOLD CAPITAL A}"

_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Patterns removed by the cleaning steps.
_ARTIFACT = r"(?i)(?=[&qr])(?:&quot;|quot|re:)"
_LINK = rf"(?=[hw])(?:https?://|www\.){NOT_SPACE}++"
_SOCIAL_TAG = rf"[@#][{WORD}]++"
_DIGIT = r"\p{Nd}"
_PUNCTUATION = rf"[\W&&[^ ]&&[^{WORD}{SPACE}]]"
_MARKUP = r"<[^<][^<>]*+>"
# The second alternative captures an unclosed tag, to avoid retrying the match at each '<' inside it.
_HTML_TAG = r"<(?:[^>\n]*+>|(?<=(<))([^>\n]*+))"

# Code points that the Unicode emoji standard (UTS #51) reserves for pictographs, including unassigned ones.
_PICTOGRAPH = (
    r"[\xa9\xae\u203c\u2049\u2122\u2139\u2194-\u2199\u21a9\u21aa\u231a\u231b\u2328\u23cf\u23e9-\u23f3\u23f8-\u23fa"
    r"\u24c2\u25aa\u25ab\u25b6\u25c0\u25fb-\u25fe\u2600-\u2767\u2795-\u2797\u27a1\u27b0\u27bf\u2934\u2935"
    r"\u2b05-\u2b07\u2b1b\u2b1c\u2b50\u2b55\u3030\u303d\u3297\u3299\x{1f000}-\x{1f0ff}\x{1f170}-\x{1f19a}"
    r"\x{1f201}-\x{1f6ff}\x{1f7e0}-\x{1f7ff}\x{1f90c}-\x{1faff}]"
)
# A pictograph with its variation selector, skin tone modifier and region tags.
_PICTOGRAPH_WITH_MODIFIERS = (
    _PICTOGRAPH + r"[\ufe0f\x{1f3fb}-\x{1f3ff}\x{e0020}-\x{e007f}]*+"
)
_FLAG = r"[\x{1f1e6}-\x{1f1ff}]{2}"
_KEYCAP = r"[#*0-9]\ufe0f?\u20e3"


def coerce_text(value: Column, missing: str = MISSING_TEXT) -> Column:
    """Cast a value to string, replacing null with `missing`."""
    return F.coalesce(value.cast("string"), F.lit(missing))


def strip_markup(content: Column) -> Column:
    """Strip HTML tags from status content. Tags may span lines but not contain '<'; entities stay encoded."""
    return F.regexp_replace(content, _MARKUP, "")


def flatten_newlines(text: Column) -> Column:
    """Replace each line feed with a space and trim leading and trailing Unicode whitespace."""
    return F.btrim(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit(_SPACE_CHARACTERS))


def remove_artifacts(text: Column) -> Column:
    """Remove '&quot;', 'quot' and 're:' case-insensitively, including inside words."""
    return F.regexp_replace(text, _ARTIFACT, "")


def remove_urls(text: Column) -> Column:
    """Remove everything from 'http://', 'https://' or 'www.' up to the next whitespace."""
    return F.regexp_replace(text, _LINK, "")


def remove_html_tags(text: Column) -> Column:
    """Remove everything from each '<' through the next '>' on the same line."""
    return F.regexp_replace(text, _HTML_TAG, "$1$2")


def remove_social_tags(text: Column) -> Column:
    """Remove mentions and hashtags, including the word after the '@' or '#'."""
    return F.regexp_replace(text, _SOCIAL_TAG, "")


def remove_numbers(text: Column) -> Column:
    """Remove decimal digits in any Unicode script."""
    return F.regexp_replace(text, _DIGIT, "")


def remove_punctuation(text: Column) -> Column:
    """Remove everything except letters, numbers, underscores and whitespace."""
    return F.regexp_replace(text, _PUNCTUATION, "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.array_join(
        split_normalized_words(F.regexp_replace(text, f"[[^ -~]&&[{SPACE}]]", " ")), " "
    )


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def pieces(text: Column) -> Column:
    """Split text on any Unicode whitespace into non-empty tokens."""
    return _matches(text, f"{NOT_SPACE}++")


def split_normalized_words(normalized_text: Column) -> Column:
    """Split whitespace-normalized text into words. Cheaper than `pieces`."""
    return F.array_remove(F.split(normalized_text, " "), "")


def letter_runs(text: Column) -> Column:
    """Extract maximal runs of letters from the lowercased text."""
    return _matches(F.lower(text), r"[a-z\p{L}]++")


def hashtags(text: Column) -> Column:
    """Extract lowercased hashtags without the '#', ignoring numeric entities such as '&#39;'."""
    return F.transform(
        _matches(text, rf"#(?<!&#)([{WORD}]++)", 1), lambda tag: F.lower(tag)
    )


def mentions(text: Column) -> Column:
    """Extract lowercased usernames from mentions, ignoring any '@' inside an email address or URL."""
    pattern = rf"@(?<![{WORD_LOOKBEHIND}/]@)([{WORD}]++)"
    return F.transform(_matches(text, pattern, 1), lambda username: F.lower(username))


def link_hosts(text: Column) -> Column:
    """Extract the lowercased hostname, without 'www.', from every URL that has one."""

    def extract_host(url: Column) -> Column:
        hostname = F.lower(
            F.regexp_extract(url, r"\A(?:https?://)?([A-Za-z0-9.-]*)", 1)
        )
        return F.regexp_replace(hostname, r"\Awww\.", "")

    return F.array_remove(F.transform(_matches(text, _LINK), extract_host), "")


def extract_emoji(text: Column) -> Column:
    """Extract complete emoji: flags, keycaps, and pictographs with their modifiers and ZWJ sequences."""
    return _matches(
        text,
        rf"{_FLAG}|{_KEYCAP}|{_PICTOGRAPH_WITH_MODIFIERS}(?:\u200d{_PICTOGRAPH_WITH_MODIFIERS})*+",
    )


def extract_quoted_url(text: Column) -> Column:
    """Extract the URL after a leading 'RE: ', or '' if the text does not quote a post."""
    return F.regexp_extract(text, r"\ARE: (https://[^/ ]++/@[^/ ]++/[0-9]++)", 1)


def character_ngrams(text: Column) -> Column:
    """Extract character n-grams of length 1 to 3 from each '_'-padded word, excluding the '_' unigram."""

    def extract_ngrams(padded: Column, size: int) -> Column:
        return _matches(padded, f"(?=([^ ]{{{size}}}))[^ ]", 1)

    letters = F.trim(F.regexp_replace(F.lower(text), r"\P{L}++", " "))
    padded = F.regexp_replace(letters, "[^ ]++", "_$0_")
    return F.concat(
        _matches(letters, "[^ ]"), extract_ngrams(padded, 2), extract_ngrams(padded, 3)
    )
