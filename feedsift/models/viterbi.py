"""Batched Viterbi decoding of tag sequences with second-order transitions (Viterbi, 1967).

A state is the best path ending in a given tag pair, and all texts in a batch advance one token per
step. There are two decoders, which are both exact and return the same tags:

- Sparse, for tokens with few candidates: each text keeps its own list of states. Two paths with the same last
  tag differ in only one further transition, so a path that trails by more than that can recover is pruned.
- Dense, for tokens with many candidates: texts are the columns of one table of all states. Most tag trigrams
  are unseen and back off to the last tag alone, so only the best state with that tag needs to evaluate them.
  Texts whose best paths are within rounding error of each other fall back to the sparse decoder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Texts are decoded in batches of about this many states, which are kept in memory for backtracking.
_STATES_AT_ONCE = 2**22
# Approximate cost of a transition in the sparse decoder relative to the dense one.
_LIST_COST = 10
# Dense decoding needs at least this many texts per step to be worthwhile. Backtracking is quadratic in the state count.
_MIN_COLUMNS = 16
_MAX_STATES = 2048
# Path score differences below this may be due to floating-point rounding alone.
_ROUNDING_TOLERANCE = 1e-6
_UNDECIDED = -1


class TagCandidates(NamedTuple):
    """Packed candidate tags: token `t` has `widths[t]` tag IDs (`numbers`) and `scores`, from offset `starts[t]`."""

    starts: np.ndarray
    widths: np.ndarray
    numbers: np.ndarray
    scores: np.ndarray


class _TrellisStep(NamedTuple):
    """The current token of each active text, plus each state's last tag and backpointer."""

    tokens: np.ndarray
    tags: np.ndarray
    pointers: np.ndarray


def _compute_lookahead_bounds(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each transition's score plus the next one's deviation from its bigram median."""
    deviations = transitions - np.median(transitions, axis=0)
    # No transition follows the end-of-text boundary.
    deviations[:, -1] = 0
    return (transitions + deviations.min(axis=2)).ravel(), (
        transitions + (deviations.max(axis=2) + _ROUNDING_TOLERANCE)
    ).ravel()


def _concat_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges `[start, start + count)` and return the result with each range's offset in it."""
    ends = counts.cumsum()
    offsets = ends - counts
    return np.arange(ends[-1]) + (starts - offsets).repeat(counts), offsets


def _forward_pass(
    tokens: np.ndarray,
    is_boundary: np.ndarray,
    candidates: TagCandidates,
    transitions: np.ndarray,
) -> Iterator[_TrellisStep]:
    """Yield trellis steps from the first `tokens` of texts, sorted longest first, to their single-state end boundaries."""
    n_tags, flat_transitions, (lower, upper) = (
        len(transitions),
        transitions.ravel(),
        _compute_lookahead_bounds(transitions),
    )
    starts = np.zeros_like(tokens)
    n_states = np.ones_like(tokens)
    state_scores = np.zeros(1)
    tags = np.array([n_tags - 1])
    row_offsets = np.array([len(flat_transitions) - n_tags])
    while len(tokens):
        widths = candidates.widths[tokens]
        candidate_idx, candidate_offsets = _concat_ranges(
            candidates.starts[tokens], widths
        )
        tag_ids = candidates.numbers[candidate_idx]
        n_arcs = n_states.repeat(widths)
        sources, arc_offsets = _concat_ranges(starts.repeat(widths), n_arcs)
        prev_scores = state_scores[sources]
        transition_idx = row_offsets[sources] + tag_ids.repeat(n_arcs)
        prune_threshold = np.maximum.reduceat(
            prev_scores + lower[transition_idx], arc_offsets
        )
        (viable_idx,) = (
            prev_scores + upper[transition_idx] >= prune_threshold.repeat(n_arcs)
        ).nonzero()

        targets = np.arange(len(candidate_idx)).repeat(n_arcs)[viable_idx]
        sources = sources[viable_idx]
        path_scores = (
            prev_scores[viable_idx] + flat_transitions[transition_idx[viable_idx]]
        )
        state_keys = targets * n_tags + tags[sources] * (tag_ids[targets] != n_tags - 1)
        is_new_state = np.concatenate([[True], state_keys[1:] != state_keys[:-1]])
        states = is_new_state.cumsum() - 1
        targets = targets[is_new_state]
        best_scores = np.full(len(targets), -np.inf)
        backpointers = np.full(len(targets), len(state_scores))
        np.maximum.at(best_scores, states, path_scores)
        np.minimum.at(
            backpointers,
            states,
            np.where(path_scores == best_scores[states], sources, len(state_scores)),
        )

        prev_tags = tags[backpointers]
        tags = tag_ids[targets]
        state_scores = best_scores + candidates.scores[candidate_idx[targets]]
        row_offsets = (prev_tags * n_tags + tags) * n_tags
        yield _TrellisStep(tokens, tags, backpointers)
        tokens = tokens[~is_boundary[tokens]] + 1
        n_states = np.add.reduceat(np.bincount(targets), candidate_offsets)[
            : len(tokens)
        ]
        starts = n_states.cumsum() - n_states


def _decode_candidate_lists(
    firsts: np.ndarray,
    is_boundary: np.ndarray,
    candidates: TagCandidates,
    transitions: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and their best tags, backtracking to the first tokens (`firsts`) of texts sorted longest first."""
    states = np.zeros(0, np.int64)
    for step in reversed(
        list(_forward_pass(firsts, is_boundary, candidates, transitions))
    ):
        # Texts that end at this step are ordered last, as are their states.
        states = np.concatenate([states, np.arange(len(states) - len(step.tokens), 0)])
        yield step.tokens, step.tags[states]
        states = step.pointers[states]


class _Arcs:
    """Weighted arcs from the rows of a source table, covering every row of a target table."""

    def __init__(
        self, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> None:
        in_degrees = np.bincount(targets)
        # Group arcs into rounds (each target's first arc, then its second, and so on), by descending target in-degree.
        self._places = np.argsort(np.argsort(-in_degrees))
        by_target, (rounds, _) = np.argsort(targets), _concat_ranges(
            np.zeros_like(in_degrees), in_degrees
        )
        order = by_target[np.lexsort((self._places[targets[by_target]], rounds))]
        round_ends = np.bincount(rounds).cumsum()[:-1]
        self._turns = [
            (sources[arcs], weights[arcs, None]) for arcs in np.split(order, round_ends)
        ]

    def best(self, source_scores: np.ndarray) -> np.ndarray:
        """Return the maximum of source score plus arc weight for each target and column."""
        best_scores = None
        for sources, weights in self._turns:
            path_scores = source_scores[sources]
            path_scores += weights
            if best_scores is None:
                best_scores = path_scores
            else:
                np.maximum(
                    best_scores[: len(path_scores)],
                    path_scores,
                    out=best_scores[: len(path_scores)],
                )
        return best_scores[self._places]


class _StateTable:
    """Dense decoder with one row per state. Tag pairs with the same last tag and transitions share a row."""

    def __init__(self, transitions: np.ndarray, backoff: np.ndarray) -> None:
        n_tags = len(transitions)
        pairs = np.column_stack(
            [np.tile(np.arange(n_tags), n_tags), transitions.reshape(-1, n_tags)]
        )
        _, unique_idx, state_ids = np.unique(
            pairs.view(f"V{pairs[0].nbytes}"), return_index=True, return_inverse=True
        )
        self._tags = unique_idx % n_tags
        self._moves = pairs[unique_idx, 1:]
        self._rows = state_ids.reshape(n_tags, n_tags)

        deviations = self._moves - backoff[self._tags]
        self._to_last_tag = _Arcs(
            np.arange(len(self)), self._tags, deviations.min(axis=1)
        )
        states, tags = np.nonzero(
            deviations > deviations.min(axis=1, keepdims=True) + _ROUNDING_TOLERANCE**2
        )
        self._to_next = _Arcs(
            np.append(states, len(self) + np.arange(n_tags).repeat(n_tags)),
            np.append(self._rows[self._tags[states], tags], self._rows),
            np.append(self._moves[states, tags], backoff),
        )
        self.n_arcs = len(self) + len(states) + backoff.size

    def __len__(self) -> int:
        return len(self._tags)

    @cached_property
    def _ways_into(self) -> np.ndarray:
        """Transition scores indexed by target and source state. The last row targets the end-of-text boundary."""
        incoming = np.full((len(self) + 1, len(self)), -np.inf)
        incoming[self._rows[self._tags], np.arange(len(self))[:, None]] = self._moves
        incoming[-1] = self._moves[:, -1]
        return incoming

    def search(
        self, firsts: np.ndarray, lengths: np.ndarray, candidates: TagCandidates
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decode like `_decode_candidate_lists`, but yield `_UNDECIDED` where paths tie within rounding tolerance."""
        n_texts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        texts, offsets = _concat_ranges(np.zeros_like(n_texts), n_texts)
        tokens = firsts[texts] + np.arange(len(n_texts)).repeat(n_texts)
        widths = candidates.widths[tokens]
        emissions = np.full((len(self._rows), len(tokens)), -np.inf)
        candidate_idx, _ = _concat_ranges(candidates.starts[tokens], widths)
        emissions[
            candidates.numbers[candidate_idx], np.arange(len(tokens)).repeat(widths)
        ] = candidates.scores[candidate_idx]

        trellis = [np.full((len(self), len(firsts)), -np.inf)]
        steps = list(zip(offsets.tolist(), n_texts.tolist()))
        trellis[0][self._rows[-1, -1]] = 0
        for offset, count in steps:
            prev_scores = trellis[-1][:, :count]
            path_scores = self._to_next.best(
                np.concatenate([prev_scores, self._to_last_tag.best(prev_scores)])
            )
            trellis.append(
                np.add(
                    path_scores,
                    emissions[self._tags, offset : offset + count],
                    out=path_scores,
                )
            )

        states = np.full(len(firsts), len(self))
        for offset, count in reversed(steps):
            path_scores = self._ways_into[states[:count]]
            path_scores += trellis.pop().T
            states[:count] = best_states = path_scores.argmax(axis=1)
            path_scores[np.arange(count), best_states] -= _ROUNDING_TOLERANCE
            yield tokens[offset : offset + count], np.where(
                path_scores.argmax(axis=1) == best_states,
                self._tags[best_states],
                _UNDECIDED,
            )


def _split_into_batches(texts: np.ndarray, n_states: np.ndarray) -> list[np.ndarray]:
    split_points = (
        np.flatnonzero(np.diff(n_states[texts].cumsum() // _STATES_AT_ONCE)) + 1
    )
    return np.split(texts, split_points) if len(texts) else []


def viterbi_decode_batch(
    lengths: np.ndarray,
    candidates: TagCandidates,
    transitions: np.ndarray,
    backoff: np.ndarray,
) -> np.ndarray:
    """Return a tag ID per token for concatenated texts of the given `lengths`, maximizing emission plus transition scores.

    The last index on each axis of `transitions` represents a text boundary. Ties go to the earlier candidate.
    `backoff` holds the bigram transitions that unseen trigrams back off to. It only affects performance.
    """
    ends = np.cumsum(lengths)
    table = _StateTable(transitions, backoff)
    is_boundary = np.insert(np.zeros(len(candidates.starts), bool), ends, True)
    candidates = TagCandidates(
        np.insert(candidates.starts.astype(np.int64), ends, len(candidates.numbers)),
        np.insert(candidates.widths.astype(np.int64), ends, 1),
        np.append(candidates.numbers.astype(np.int64), len(transitions) - 1),
        np.append(candidates.scores, 0),
    )
    firsts = ends - lengths + np.arange(len(lengths))
    texts = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    n_pairs = candidates.widths * np.roll(candidates.widths, 1)
    best_tags = np.where(is_boundary, 0, _UNDECIDED)
    is_dense_cheaper = table.n_arcs * len(is_boundary) < _LIST_COST * (
        n_pairs @ np.roll(candidates.widths, 2)
    )
    if is_dense_cheaper and len(texts) >= _MIN_COLUMNS and len(table) <= _MAX_STATES:
        dense_texts = texts[lengths[texts] <= 2 * lengths[texts[_MIN_COLUMNS - 1]]]
        for batch in _split_into_batches(dense_texts, lengths * np.int64(len(table))):
            for tokens, tags in table.search(firsts[batch], lengths[batch], candidates):
                best_tags[tokens] = tags
    is_unresolved = np.logical_or.reduceat(best_tags == _UNDECIDED, firsts)
    for batch in _split_into_batches(
        texts[is_unresolved[texts]], np.add.reduceat(n_pairs, firsts)
    ):
        for tokens, tags in _decode_candidate_lists(
            firsts[batch], is_boundary, candidates, transitions
        ):
            best_tags[tokens] = tags
    return best_tags[~is_boundary]
