"""Plain Python reference implementation of the Merkle manifest. Rows are `(doc_id, text, lang, source, n_chars)`."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

Proof = list[tuple[str, str]]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_tree(digests: list[str], fanout: int) -> tuple[str, list[Proof]]:
    """Return the root hash and an inclusion proof for each input digest."""
    if len(digests) == 1:
        return digests[0], [[]]
    groups = [
        digests[start : start + fanout] for start in range(0, len(digests), fanout)
    ]
    root, parent_proofs = build_merkle_tree(
        [sha256(*group) for group in groups], fanout
    )
    steps = (
        (group[:i], group[i + 1 :], parent_proof)
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    )
    return root, [
        [("".join(left), "".join(right)), *parent_proof]
        for left, right, parent_proof in steps
    ]


def folded(digest: str, proof: Proof) -> str:
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def build_manifest_rows(rows: Sequence[tuple], fanout: int = 16) -> list[tuple]:
    """Return `(row, leaf hash, subroot, root, proof)` for each row, in leaf order."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    rows_by_source = [
        [row for row in sorted_rows if row[3] == source] for source in sources
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), fanout)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]
