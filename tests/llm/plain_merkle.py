"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib
from itertools import batched, groupby
from typing import NamedTuple

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


class ManifestEntry(NamedTuple):
    """A row with its leaf hash, per-source root, overall root and inclusion proof."""

    row: tuple
    leaf: str
    subroot: str
    root: str
    proof: list[tuple[str, str]]


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    """Hash a row's length-prefixed fields, encoding nulls as ``-``."""
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def fold(node: str, proof: list[tuple[str, str]]) -> str:
    """Recompute the root hash from a node and its inclusion proof."""
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, arity))
    root, parent_proofs = build_merkle_tree(
        [digest(*group) for group in sibling_groups], arity
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *parent_proof]
        for group, parent_proof in zip(sibling_groups, parent_proofs, strict=True)
        for i in range(len(group))
    ]


def build_manifest(rows: list[tuple], arity: int = 3) -> list[ManifestEntry]:
    """Build manifest entries in leaf order from rows whose columns match ``FIELDS``."""

    def sort_key(row: tuple) -> tuple:
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf, group)), arity) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        ManifestEntry(row, leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]
