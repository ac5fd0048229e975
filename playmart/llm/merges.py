"""Convert BPE merge rules into constraints that can be checked from left to right.

A piece t, merged from (p, s), forms at the end of a text if and only if p is still the last piece
before s when t's merge is applied. This can be determined from the final piece ending at that
position: it must be p, or be derived from p by a later merge. Pieces are arranged in a tree, each
as a child of its right half, and numbered in DFS preorder with later merges first, so the valid
predecessors form a contiguous range. The last piece of a text is then the longest one whose
constraint holds, and the pieces before it are the tokenization of the remaining prefix.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count, pairwise
from typing import AnyStr

# A piece's preorder `number`, and the allowed range [`low`, `high`] for the number of the piece
# ending `back` units before its end. A single-unit piece has `back` 0 and is always valid.
CONSTRAINT_FIELDS = ("number", "back", "low", "high")


def merge_constraints(
    pieces: Iterable[AnyStr], rank: Callable[[AnyStr, AnyStr], float]
) -> dict[AnyStr, tuple[int, int, int, int]]:
    """Return the constraint for each reachable piece. Merges with a lower `rank` apply first.

    `rank` must return infinity for pairs that do not merge. Raises ValueError if a piece depends
    on a later merge than its own.
    """
    pieces = list(pieces)
    merge_pairs = {
        piece: pair for piece in pieces if (pair := _final_merge_pair(piece, rank))
    }
    ranks = {piece: rank(*pair) for piece, pair in merge_pairs.items()}
    children = defaultdict(list)
    for piece in sorted(merge_pairs, key=ranks.get, reverse=True):
        children[merge_pairs[piece][1]].append(piece)
    preorder, subtree_end, counter = {}, {}, count()

    def visit(piece: AnyStr) -> None:
        preorder[piece] = subtree_end[piece] = next(counter)
        for child in children[piece]:
            visit(child)
            subtree_end[piece] = subtree_end[child]

    def build_constraint(piece: AnyStr) -> tuple[int, int, int, int]:
        if len(piece) == 1:
            return preorder[piece], 0, 0, 0
        left, right = merge_pairs[piece]
        later_merge_ends = [
            subtree_end[child]
            for child in children[left]
            if ranks[child] > ranks[piece]
        ]
        return (
            preorder[piece],
            len(right),
            preorder[left],
            max(later_merge_ends, default=preorder[left]),
        )

    for root in (piece for piece in pieces if len(piece) == 1):
        visit(root)
    return {piece: build_constraint(piece) for piece in preorder}


def _final_merge_pair(
    piece: AnyStr, rank: Callable[[AnyStr, AnyStr], float]
) -> list[AnyStr] | None:
    """Run BPE on `piece` and return the final pair that forms it, or None if no merge forms it."""
    parts = [piece[index : index + 1] for index in range(len(piece))]
    max_applied_rank = -math.inf
    while (ranks := [rank(*pair) for pair in pairwise(parts)]) and min(
        ranks
    ) < math.inf:
        if len(parts) == 2:
            if ranks[0] < max_applied_rank:
                raise ValueError(
                    f"the piece {piece!r} is built from a later merge than its own"
                )
            return parts
        index, max_applied_rank = ranks.index(min(ranks)), max(
            max_applied_rank, min(ranks)
        )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return None
