"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import sentencepiece
import tokenizers

from feedsift.llm.tokenization import tokenizer_path

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence[str], length: int) -> list[tuple]:
    return (
        [
            tuple(items[start : start + length])
            for start in range(len(items) - length + 1)
        ]
        if length
        else []
    )


def compute_contamination(
    texts: Sequence[str | None], benchmark_items: Sequence[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word count, matching item IDs and contamination flag."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_MAP),
        )

    ngram_index: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(
            tokenize(text), min(ngram_size, len(tokenize(text)))
        ):
            ngram_index.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    results, lengths = [], set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matches = [
            (start, ngram)
            for size in lengths
            for start, ngram in enumerate(sliding_windows(words, size))
            if ngram in ngram_index
        ]
        n_matched = len(
            {start + offset for start, ngram in matches for offset in range(len(ngram))}
        )
        item_ids = sorted(
            {item_id for _, ngram in matches for item_id in ngram_index[ngram]}
        )
        results.append(
            (
                len(words),
                n_matched,
                ",".join(item_ids),
                n_matched > 0 and 20 * n_matched >= len(words),
            )
        )
    return results


def build_shingles(text: str | None, n_words: int) -> set[tuple]:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return set(sliding_windows(words, min(n_words, len(words))))


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    n_common = len(left & right)
    return n_common > 0 and 100 * n_common >= threshold_pct * (
        len(left) + len(right) - n_common
    )


def find_near_duplicate_groups(
    rows: Sequence[tuple], n_words: int, threshold_pct: int
) -> list[tuple]:
    """Return each row's ID, its shingle count, and the lowest ID in its near-duplicate group."""
    shingle_sets, groups = [build_shingles(row[1], n_words) for row in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        sizes = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if 100 * sizes[0] >= threshold_pct * sizes[1] and is_similar(
            shingle_sets[i], shingle_sets[j], threshold_pct
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {group: [] for group in groups}
    for row, group in zip(rows, groups):
        ids_by_group[group] += [] if row[0] is None else [row[0]]
    return [
        (row[0], len(shingles), min(ids_by_group[group], default=None))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def deduplicate_line_runs(
    rows: Sequence[tuple], min_lines: int, min_line_length: int, min_occurrences: int
) -> dict[tuple, str]:
    """Map each `(doc_id, text)` to its text with previously seen runs of lines removed."""
    seen, results = set(), {}
    docs = sorted(
        {row[:2] for row in rows if row[1] is not None},
        key=lambda row: (row[0] is None, row),
    )
    line_counts = Counter(line for _, text in docs for line in text.split("\n"))
    for doc_id, text in docs:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for length in {1, min_lines}:
            for indices in sliding_windows(non_blank_indices, length):
                run = tuple(lines[i] for i in indices)
                is_long_or_frequent = (
                    len(run[0]) >= min_line_length
                    or line_counts[run[0]] >= min_occurrences
                )
                if run in seen and (
                    length == min_lines
                    or is_long_or_frequent
                    and any(map(str.isalnum, run[0]))
                ):
                    removed.update(indices)
                seen.add(run)
        results[doc_id, text] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return results


def find_run_occurrences(texts: Sequence[Sequence[str]]) -> dict[tuple, list[tuple]]:
    """Map each run of lines to its occurrences: (text index, start index, previous line, next line)."""
    occurrences: dict[tuple, list[tuple]] = {}
    for text_index, lines in enumerate(texts):
        padded = [text_index, *lines, text_index]
        for start, end in combinations(range(len(lines) + 1), 2):
            occurrences.setdefault(tuple(lines[start:end]), []).append(
                (text_index, start, padded[start], padded[end + 1])
            )
    return occurrences


def compute_rule_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag fixed-rule failures."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeated = {
        start + offset
        for start, ngram in enumerate(sliding_windows(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        fails_rules,
    )


def compute_mix_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate the total word count by weight, redistributing any excess over a source's cap."""
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def encode_texts(tokenizer_name: str, texts: Sequence[str | None]) -> list[list[int]]:
    """Encode each full text directly with the underlying tokenizer library."""
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(tokenizer_name)
        ).encode(texts)
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
