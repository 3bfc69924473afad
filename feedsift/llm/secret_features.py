"""Candidate extraction and feature engineering for the model that separates secrets from false positives."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Known API key prefixes of public services.
_KEY_PREFIXES = (
    r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_"
)

# An assignment is a name, an operator and a value. Values have this minimum length; no part has a maximum length.
_MIN_VALUE_LENGTH = 4

# Match `=`, `:`, `=>` and `:=`, but not comparisons. Whitespace is the operator after a CLI option or HTTP auth scheme.
_ASSIGNMENT_OPERATORS = (
    r"[=:](?<![=!<>:].)(?:(?<==)>|(?<=:)=)?+(?![=:]|//)[ \t]*+",
    r"-(?<!\S-)-?[A-Za-z][\w-]*+[ \t]++(?![-=:])",
    r"B(?:earer|asic)[ \t]++",
)
_QUOTED_VALUE = (
    "[bru]?(?:"
    + "|".join(rf"{quote}((?:[^{quote}\\\n]++|\\.)++){quote}" for quote in "\"'`")
    + ")"
)
# An unquoted value must not be the next assignment or extend into it, e.g. in a URL query string.
_UNQUOTED_VALUE = (
    r"""(?![A-Za-z_][\w.-]*+=[^\s=])((?:[^\s"'`,;?&]++|[?&](?![\w.-]++=))++)"""
)
_TRAILING_PUNCTUATION = ".)]}"

# Candidate patterns as (kind, regex). The last group captures the value, and earlier patterns take priority on overlap.
_PATTERNS = [
    (
        "private_key",
        re.compile(
            r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s++((?:[A-Za-z0-9+/=]{4,}+\r?\n?)++)"
        ),
    ),
    ("url_password", re.compile(r"://[^\s/:@]*+:([^\s/@]++)@")),
    *(
        ("assigned_value", re.compile(operator + _QUOTED_VALUE))
        for operator in _ASSIGNMENT_OPERATORS
    ),
    ("assigned_value", re.compile(r">[ \t]*+([^<>\n]++)</")),
    *(
        ("bare_value", re.compile(operator + _UNQUOTED_VALUE))
        for operator in _ASSIGNMENT_OPERATORS
    ),
    (
        "long_token",
        re.compile(
            r"(?<![\w+/.-])(?=[\w+/.-]{16})((?:[\w+/-]++|\.(?=[\w-]))++={0,2})",
            re.ASCII,
        ),
    ),
]
_KNOWN_PREFIX = re.compile(_KEY_PREFIXES)
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT = re.compile(r"""(?:[=:>]|-\w++ )\s*+[bru]?["'`]?\Z""")
_BLANKS = re.compile(r"[ \t]++")

# Common non-secret formats: code (a call, subscript or member access), dates, and variables or templates.
_VALUE_FORMATS = {
    "code": re.compile(
        r"[A-Za-z_]\w*+(?:\.[A-Za-z_]\w*+\Z|(?:\.[A-Za-z_]\w*+)*+[(\[])"
    ),
    "date": re.compile(r"\d{4}-\d\d-\d\d"),
    "template": re.compile(r"[<{%]|\$[{(A-Z_]{2}"),
}

# Keywords that indicate a secret, a placeholder or a harmless identifier, and path components of sample or config files.
_PASSWORD_WORDS = frozenset("pass passphrase passwd password pwd secret".split())
_SECRET_WORDS = _PASSWORD_WORDS | frozenset(
    "auth authorization bearer credential key private token".split()
)
_PLACEHOLDER_WORDS = frozenset(
    "changeme dummy example false here insert none null redacted todo true your".split()
)
_NON_SECRET_WORDS = frozenset(
    "checksum commit digest etag example hash id integrity md public sha uuid version".split()
)
_SAMPLE_PATHS = frozenset(
    "doc docs example examples fixture fixtures mock readme sample samples test tests".split()
)
_CONFIG_PATHS = frozenset(
    "conf config credentials deploy env ini prod properties secrets settings yaml yml".split()
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3
_WORD_BUCKETS = 16
_PATH_BUCKETS = 8

# Shorter dictionary words appear in random strings by chance.
MIN_WORD_LENGTH = 4

FEATURE_NAMES = (
    *(
        "length",
        "entropy",
        "digits",
        "capitals",
        "symbols",
        "hex_digits",
        "known_prefix",
    ),
    *(
        "class_changes",
        "small_steps",
        "dictionary_coverage",
        *_VALUE_FORMATS,
        "placeholder_word",
    ),
    *(
        "sample_path",
        "config_path",
        *(f"path_{bucket}" for bucket in range(_PATH_BUCKETS)),
    ),
    *("assigned", "enclosed", "password_word", "secret_word", "harmless_word"),
    *(f"neighbour_{bucket}" for bucket in range(_WORD_BUCKETS)),
)


class WordDictionary:
    """Lowercase dictionary words, indexed by prefix."""

    def __init__(self, words: Iterable[str]) -> None:
        self._words = frozenset(words)
        self._lengths: dict[str, set[int]] = {}
        for word in self._words:
            self._lengths.setdefault(word[:MIN_WORD_LENGTH], set()).add(len(word))

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, using greedy longest match."""
        lowered, pos, n_covered = value.lower(), 0, 0
        while pos < len(lowered):
            lengths = self._lengths.get(lowered[pos : pos + MIN_WORD_LENGTH], ())
            matches = [
                word
                for length in lengths
                if (word := lowered[pos : pos + length]) in self._words
            ]
            length = max(map(len, matches), default=0)
            pos, n_covered = pos + max(length, 1), n_covered + length
        return n_covered / len(lowered)


class Candidate(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str


def _get_left_context(text: str, start: int) -> str:
    """Return the context before `start`, collapsing spaces and tabs so padding cannot push a name out of the window."""
    lookback = _CONTEXT_CHARS
    while (
        len(context := _BLANKS.sub(" ", text[max(start - lookback, 0) : start]))
        < _CONTEXT_CHARS
        and lookback < start
    ):
        lookback *= 2
    return context[-_CONTEXT_CHARS:]


def candidates(text: str) -> Iterator[Candidate]:
    """Scan the full text and yield non-overlapping spans that may be secrets."""
    covered = bytearray(len(text))
    for kind, pattern in _PATTERNS:
        for match in pattern.finditer(text):
            value = match[match.lastindex].rstrip(
                _TRAILING_PUNCTUATION if kind == "bare_value" else None
            )
            start = match.start(match.lastindex)
            end = start + len(value)
            is_trivial = (
                _is_plain_word(value)
                if kind == "long_token"
                else len(value) < _MIN_VALUE_LENGTH
            )
            if covered.find(1, start, end) < 0 and (
                kind == "url_password" or not is_trivial
            ):
                covered[start:end] = b"\1" * len(value)
                yield Candidate(
                    start,
                    end,
                    kind,
                    value,
                    _get_left_context(text, start),
                    text[end : end + _CONTEXT_CHARS],
                )


def _is_plain_word(value: str) -> bool:
    return bool(_PLAIN_WORD.fullmatch(value)) and not _KNOWN_PREFIX.match(value)


def _character_class(character: str) -> str:
    return (
        "9"
        if character.isdigit()
        else "A" if character.isupper() else "a" if character.isalpha() else "-"
    )


def _split_identifier(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(text)]


def _hashed_bag_of_words(words: Sequence[str], n_buckets: int) -> list[int]:
    bucket_counts = Counter(zlib.crc32(word.encode()) % n_buckets for word in words)
    return [bucket_counts[bucket] for bucket in range(n_buckets)]


def _proximity_score(
    words_by_distance: Sequence[str], keywords: frozenset[str]
) -> float:
    return next(
        (
            1 / distance
            for distance, word in enumerate(words_by_distance, 1)
            if word in keywords
        ),
        0,
    )


def features(
    value: str, before: str, after: str, path: str, dictionary: WordDictionary
) -> list[float]:
    """Return the feature vector of a non-empty value, in `FEATURE_NAMES` order."""
    length = len(value)
    char_classes = list(map(_character_class, value))
    preceding_words = _split_identifier(before)[::-1][:_CONTEXT_WORDS]
    path_parts = _split_identifier(path)
    feature_values = (
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "9A-"),
        sum(character in "0123456789abcdef" for character in value.lower()) / length,
        bool(_KNOWN_PREFIX.match(value)),
        sum(prev != curr for prev, curr in pairwise(char_classes)) / length,
        sum(abs(prev - curr) <= 1 for prev, curr in pairwise(map(ord, value))) / length,
        dictionary.coverage(value),
        *(bool(pattern.match(value)) for pattern in _VALUE_FORMATS.values()),
        not _PLACEHOLDER_WORDS.isdisjoint(_split_identifier(value)),
        not _SAMPLE_PATHS.isdisjoint(path_parts),
        not _CONFIG_PATHS.isdisjoint(path_parts),
        *_hashed_bag_of_words(path_parts, _PATH_BUCKETS),
        bool(_ASSIGNMENT.search(before)),
        after.startswith(('"', "'", "`", "</")),
        *(
            _proximity_score(preceding_words, keywords)
            for keywords in (_PASSWORD_WORDS, _SECRET_WORDS, _NON_SECRET_WORDS)
        ),
        *_hashed_bag_of_words(
            preceding_words + _split_identifier(after)[:1], _WORD_BUCKETS
        ),
    )
    return list(map(float, feature_values))
