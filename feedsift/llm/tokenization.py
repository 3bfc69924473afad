"""Wrappers for pretrained tokenizers that encode each distinct pre-token once instead of every full text.

A pre-token is a word together with its leading whitespace. Subword tokenizers do not merge across the
space that ends a word, so a text's token ids are the concatenation of its pre-tokens' ids.
"""

from __future__ import annotations

import json
import os
import re
import sys
import weakref
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers

from feedsift.llm.arrays import KeyHashTable, offsets_from_lengths, expand_ranges
from feedsift.llm.words import TextSlices, TextBuffer

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

# Texts used to check that encoding by pre-token gives the same ids as encoding the full text.
_PROBE_TEXTS = [
    "It is one of the best,  isn't it? ",
    "  a \n b\n  c\t 12 345   é ́ ▁ <s> <|endoftext|> .   ",
    " ",
]

_PRE_TOKENS_PER_CALL = 4096


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _whitespace_end_table() -> np.ndarray:
    """Build a lookup table of whether two consecutive bytes may end in a whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in [
        _SPACE_MARKER,
        *filter(str.isspace, map(chr, range(sys.maxunicode + 1))),
    ]:
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _split_after_words(content: TextBuffer) -> TextSlices:
    space_positions = np.flatnonzero(content.units == ord(" "))
    preceding_bytes = (
        content.units.take(space_positions - distance, mode="clip")
        for distance in (2, 1)
    )
    return content.cut_at(space_positions[~_whitespace_end_table()[*preceding_bytes]])


class _SentencePieceTokenizer:
    """Backend for SentencePiece `.model` files. The library prepends a space to each text, so every pre-token has one."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.n_ids = self._model.get_piece_size()

    def may_join_words(self) -> bool:
        pieces = self._model.id_to_piece(list(range(self.n_ids)))
        return any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces)

    def prepared(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        space_ids = [self._model.piece_to_id(_SPACE_MARKER)]
        return [
            ids or space_ids
            for ids in self.encode_texts([pre_token[1:] for pre_token in pre_tokens])
        ]


class _PlainTextFastPath:
    """Fast path for regex-splitting tokenizers that passes the words of plain text directly to the model.

    The library spends three quarters of its time tracking offsets through its normalizer and
    pre-tokenizer. The characters in `_PLAIN` never combine with their neighbours and have long-stable
    Unicode properties, so a translation table built from the library's normalizer, together with the
    tokenizer's own regex, produces the same words.
    """

    # Whitespace, printable ASCII, and Latin, Greek and Cyrillic letters.
    _PLAIN = re.compile(
        r"[\t\n\r -~\u00c0-\u012f\u0131-\u017f\u03a3-\u03ce\u0400-\u045f]*"
    )
    _LOCAL_STEPS = (
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    )

    def __init__(self, tokenizer: tokenizers.Tokenizer, pattern: str) -> None:
        plain_code_points = [
            code_point
            for code_point in range(0x460)
            if self._PLAIN.fullmatch(chr(code_point))
        ]
        byte_level = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._normalized = {
            code_point: tokenizer.normalizer.normalize_str(chr(code_point))
            for code_point in plain_code_points
        }
        byte_table = {
            code_point: byte_level.pre_tokenize_str(chr(code_point))[0][0]
            for code_point in plain_code_points
        }
        model = tokenizer.model

        @lru_cache(maxsize=2**14)
        def encode_word(word: str) -> list[int]:
            return [token.id for token in model.tokenize(word.translate(byte_table))]

        self._words = regex.compile(pattern).findall
        self._word_ids = encode_word

    @classmethod
    def of(cls, tokenizer: tokenizers.Tokenizer) -> _PlainTextFastPath | None:
        """Return a fast path if the tokenizer keeps only whitespace-free regex matches, as bytes; otherwise None."""
        components = tokenizer.normalizer, tokenizer.pre_tokenizer
        if None in components:
            return None
        normalizer_config, pre_tokenizer_config = (
            json.loads(component.__getstate__()) for component in components
        )
        is_context_free = all(
            step in cls._LOCAL_STEPS
            for step in normalizer_config.get("normalizers", [normalizer_config])
        )
        drops_spaces = [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a  1 . ")
        ] == ["a", "1", "."]
        match pre_tokenizer_config.get("pretokenizers"):
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                is_context_free and drops_spaces and not regex.compile(pattern).groups
            ):
                return cls(tokenizer, pattern)
        return None

    def encode(self, text: str) -> list[int] | None:
        """Encode a text that contains no special tokens. Return None if it has characters outside `_PLAIN`."""
        if not self._PLAIN.fullmatch(text):
            return None
        return [
            token_id
            for word in self._words(text.translate(self._normalized))
            for token_id in self._word_ids(word)
        ]


class _JsonTokenizer:
    """Backend for Hugging Face `tokenizers` `.json` files."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.n_ids = max(self._model.get_vocab().values()) + 1
        self._added = list(self._model.get_added_tokens_decoder().values())
        self._special = re.compile(
            "|".join(re.escape(token.content) for token in self._added) or "(?!)",
            re.IGNORECASE,
        )
        self._shortcut = _PlainTextFastPath.of(self._model)

    def may_join_words(self) -> bool:
        return self._model.pre_tokenizer is None or any(
            token.rstrip or " " in token.content for token in self._added
        )

    def prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        if not self._shortcut:
            return self.encode_texts(pre_tokens)
        fast_path_ids = [
            None if self._special.search(text) else self._shortcut.encode(text)
            for text in pre_tokens
        ]
        fallback_ids = iter(
            self.encode_texts(
                [text for text, ids in zip(pre_tokens, fast_path_ids) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]


@dataclass(frozen=True)
class Tokenizer:
    """A picklable tokenizer that holds its file's contents, so executors do not need access to the file."""

    content: bytes
    is_json: bool

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Load a `tokenizers` file (`.json`) or a SentencePiece model (any other extension)."""
        return cls(Path(path).read_bytes(), path.endswith(".json"))

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.content, self.is_json)

    @cached_property
    def _library(self) -> _JsonTokenizer | _SentencePieceTokenizer:
        return (
            _JsonTokenizer(self.content)
            if self.is_json
            else _SentencePieceTokenizer(self.content)
        )

    @property
    def n_ids(self) -> int:
        return self._library.n_ids

    @cached_property
    def respects_words(self) -> bool:
        """Whether texts can safely be split into pre-tokens. If not, each text is treated as a single pre-token."""
        backend = self._library
        pre_tokens = _split_after_words(
            TextBuffer.as_bytes(backend.prepared(pa.array(_PROBE_TEXTS)))
        )
        pre_token_ids = backend.encode_pre_tokens(pre_tokens.strings())
        full_text_ids = backend.encode_texts(_PROBE_TEXTS)
        return not backend.may_join_words() and list(chain(*pre_token_ids)) == list(
            chain(*full_text_ids)
        )

    def pre_tokens(self, texts: pa.Array) -> TextSlices:
        if self.respects_words:
            return _split_after_words(
                TextBuffer.as_bytes(self._library.prepared(texts))
            )
        return TextBuffer.as_bytes(texts).cut_at(np.zeros(0, np.int64))

    def encode(self, pre_tokens: TextSlices) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token, bypassing `PreTokenCache`."""
        encode_batch = (
            self._library.encode_pre_tokens
            if self.respects_words
            else self._library.encode_texts
        )
        encoded: list[list[int]] = []
        for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
            encoded += encode_batch(
                pre_tokens[start : start + _PRE_TOKENS_PER_CALL].strings()
            )
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    @cached_property
    def cache(self) -> PreTokenCache:
        """The pre-token cache. When the tokenizer is broadcast, it is reused across tasks in each Python worker.

        It holds only a weak reference to the tokenizer, so its memory is freed as soon as the worker
        drops the broadcast value.
        """
        return PreTokenCache(weakref.proxy(self))


class PreTokenCache:
    """Cache of token ids keyed by the 64-bit hash of the pre-token. It is cleared when full.

    At the default capacity, a full cache uses about 100 MB.
    """

    def __init__(
        self, tokenizer: Tokenizer, capacity: int = 2**21, ids_per_entry: int = 6
    ) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._id_capacity = capacity * ids_per_entry
        self._clear()

    def _clear(self, min_entries: int = 0, min_ids: int = 0) -> None:
        self._table = KeyHashTable(max(self._capacity, min_entries))
        self._bounds = np.zeros(self._table.capacity + 1, np.int64)
        self._ids = np.zeros(max(self._id_capacity, min_ids), np.uint32)

    def _entries(self, pre_tokens: TextSlices, keys: np.ndarray) -> np.ndarray:
        entries = self._table.find(keys)
        misses = np.flatnonzero(entries < 0)
        unique_misses = np.unique_all(keys[misses])
        ids, lengths = self._tokenizer.encode(pre_tokens[misses[unique_misses.indices]])
        n_entries = self._table.size
        n_cached_ids = self._bounds[self._table.size]
        if n_entries + len(lengths) > self._table.capacity or n_cached_ids + len(
            ids
        ) > len(self._ids):
            self._clear(len(lengths), len(ids))
            if n_entries:
                return self._entries(pre_tokens, keys)
        self._table.add(unique_misses.values)
        self._bounds[n_entries + 1 : n_entries + 1 + len(lengths)] = (
            n_cached_ids + np.cumsum(lengths)
        )
        self._ids[n_cached_ids : n_cached_ids + len(ids)] = ids
        entries[misses] = n_entries + unique_misses.inverse_indices
        return entries

    def lengths(self, pre_tokens: TextSlices, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, given the pre-token hashes in `keys`."""
        entries = self._entries(pre_tokens, keys)
        return self._bounds[entries + 1] - self._bounds[entries]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the per-text offsets."""
        pre_tokens = self._tokenizer.pre_tokens(texts)
        entries = self._entries(pre_tokens, pre_tokens.hashes())
        starts = self._bounds[entries]
        ends = self._bounds[entries + 1]
        return (
            self._ids[expand_ranges(starts, ends)[1]],
            offsets_from_lengths(ends - starts)[pre_tokens.bounds],
        )
