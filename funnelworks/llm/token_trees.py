"""Incremental token counting, with a cost proportional to the edit size rather than the text size.

Each document stores a segment tree over its pre-tokens. A leaf is a run of pre-tokens ending at a stable
boundary, and each node holds the character and token counts of its subtree. An edit locates its leaves by
descending the character counts; only those leaves are re-encoded, and only their ancestors are updated.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.arrays import Ragged, make_struct_array
from funnelworks.llm.characters import is_char_start
from funnelworks.llm.pretokenizer import is_stable_boundary, find_piece_starts
from funnelworks.llm.vocabulary import Vocabulary
from funnelworks.llm.workers import make_arrow_udf
from funnelworks.operators.relational import aggregate

# Pre-tokens per leaf. Larger leaves give smaller trees, but more text to re-encode around each edit.
LEAF_PIECES = 16

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

# A leaf's (character count, token count).
Leaf = tuple[int, int]


class Edit(NamedTuple):
    """A replacement of the characters in ``[start, stop)`` with ``inserted``."""

    start: int
    stop: int
    inserted: str


@dataclass
class Region:
    """The leaves ``first`` to ``last`` (inclusive), with their character range and the edits inside it."""

    first: int
    last: int
    start: int
    stop: int
    edits: list[Edit]


class TokenTree(NamedTuple):
    """Segment tree of character and token counts in heap order: node 1 is the root, leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "TokenTree":
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(
            *map(
                list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
            )
        )
        for sums in tree:
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and character range of the leaf containing ``position``, clamped to the text."""
        chars, width = self.chars, len(self.chars) // 2
        position = min(max(position, 0), chars[1] - 1)
        node = 1
        start = 0
        while node < width:
            node *= 2
            if position >= start + chars[node]:
                start += chars[node]
                node += 1
        return node - width, start, start + chars[node]

    def regions(self, edits: Iterable[Edit]) -> list[Region]:
        """Group sorted edits by affected leaf range. One character of context per side keeps the boundaries stable."""
        regions: list[Region] = []
        for edit in edits:
            (first, start, _), (last, _, stop) = self.locate(
                edit.start - 1
            ), self.locate(edit.stop)
            if regions and first <= regions[-1].last:
                regions[-1].last, regions[-1].stop = last, stop
                regions[-1].edits.append(edit)
            else:
                regions.append(Region(first, last, start, stop, [edit]))
        return regions

    def replaced(self, changes: Sequence[tuple[Region, Sequence[Leaf]]]) -> "TokenTree":
        """Return the tree with each region's leaves replaced. Updates in place unless a region overflows."""
        if any(
            len(leaves) > region.last - region.first + 2 for region, leaves in changes
        ):
            return self._regrown(changes)
        for region, leaves in changes:
            for i, leaf_index in enumerate(range(region.first, region.last + 1)):
                self._assign(
                    leaf_index,
                    leaves[i:] if leaf_index == region.last else leaves[i : i + 1],
                )
        return self

    def _assign(self, leaf_index: int, leaves: Sequence[Leaf]) -> None:
        for field_index, sums in enumerate(self):
            node = len(sums) // 2 + leaf_index
            delta = sum(leaf[field_index] for leaf in leaves) - sums[node]
            while node:
                sums[node] += delta
                node //= 2

    def _regrown(self, changes: Sequence[tuple[Region, Sequence[Leaf]]]) -> "TokenTree":
        old_leaves, leaves, cursor = list(zip(*self))[len(self.chars) // 2 :], [], 0
        for region, new_leaves in changes:
            leaves += [*old_leaves[cursor : region.first], *new_leaves]
            cursor = region.last + 1
        return TokenTree.over(
            [leaf for leaf in leaves + old_leaves[cursor:] if leaf[0]]
        )


def _encode_leaves(
    text: pa.Array, vocabulary: Vocabulary, leaf_pieces: int
) -> list[list[Leaf]]:
    """Tokenize each text and return its leaves, split at every ``leaf_pieces``-th stable boundary."""
    texts = Ragged.from_text(text)
    starts = find_piece_starts(texts)
    pieces = Ragged(np.arange(len(starts)), np.searchsorted(starts, texts.offsets))
    is_stable = is_stable_boundary(texts, starts)
    is_stable[pieces.heads] = True
    boundaries = pieces.where(is_stable)
    splits = boundaries.where(boundaries.places() % leaf_pieces == 0)
    token_counts = np.diff(
        vocabulary.encode_pieces(texts, starts).offsets[
            np.append(splits.values, len(starts))
        ]
    )
    char_counts = Ragged(
        is_char_start(texts.values), np.append(starts[splits.values], len(texts.values))
    ).sums()
    leaves = zip(char_counts.tolist(), token_counts.tolist())
    return [list(islice(leaves, count)) for count in splits.lengths.tolist()]


def _normalize_edits(
    edits: Iterable[Mapping[str, Any] | None], length: int
) -> list[Edit]:
    """Sort edits by position, clamp them to the text and trim any overlap with earlier edits."""
    sorted_edits = sorted(
        (
            edit["start"],
            edit["start"] + max(edit["n_deleted"] or 0, 0),
            edit["inserted"] or "",
        )
        for edit in edits
        if edit and edit["start"] is not None
    )
    normalized, cursor = [], 0
    for start, stop, inserted in sorted_edits:
        start, cursor = (
            min(max(position, cursor), length) for position in (start, stop)
        )
        normalized.append(Edit(start, cursor, inserted))
    return normalized


def _patch_text(text: str, edits: Iterable[Edit], start: int, stop: int) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.inserted]
        start = edit.stop
    return "".join([*parts, text[start:stop]])


def _build_tree_columns(trees: Sequence[TokenTree]) -> dict[str, pa.Array]:
    sums = {
        name: pa.array([getattr(tree, name) for tree in trees], pa.list_(pa.int32()))
        for name in TokenTree._fields
    }
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "tree": make_struct_array(**sums),
    }


def build_token_trees(
    docs: DataFrame, vocabulary: Vocabulary, *, leaf_pieces: int = LEAF_PIECES
) -> DataFrame:
    """Add ``n_tokens`` and ``tree`` columns. Store ``tree`` with the text, as ``apply_edits`` requires it.

    Null and empty texts have zero tokens. Each row is counted independently and in full, regardless of
    its id or length. Existing columns with the same names are replaced. Empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build_trees(text: pa.Array) -> pa.Array:
        return make_struct_array(
            **_build_tree_columns(
                list(
                    map(
                        TokenTree.over,
                        _encode_leaves(text, broadcast_vocab.value, leaf_pieces),
                    )
                )
            )
        )

    result = make_arrow_udf(
        docs.sparkSession, build_trees, f"n_tokens bigint, tree {_TREE_SCHEMA}"
    )(F.make_valid_utf8("text"))
    return docs.withColumns({name: result[name] for name in ("n_tokens", "tree")})


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from a table of ``doc_id``, ``start``, ``n_deleted`` and ``inserted``.

    Edit rows are deduplicated, and those with a null or unmatched ``doc_id`` are ignored.
    """
    edits_by_doc = aggregate(
        edits.where("doc_id IS NOT NULL"),
        ["doc_id"],
        edits="collect_set(struct(start, n_deleted, inserted))",
    )
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(
    trees: DataFrame,
    vocabulary: Vocabulary,
    edits: Column | str = "edits",
    *,
    leaf_pieces: int = LEAF_PIECES,
) -> DataFrame:
    """Apply each row's edits and update its ``text``, ``n_tokens`` and ``tree``.

    ``edits`` is an array of (``start``, ``n_deleted``, ``inserted``) structs, using 0-based character offsets
    into the current text. Positions are clamped to the text, overlapping deletions are merged, and edits
    at the same position are ordered by their other fields. An edit with a null start is ignored; other
    nulls mean nothing to delete or insert. A null text is treated as empty, and stays null if unedited.
    ``reencoded_chars`` is the number of re-encoded characters, and replaces any column of that name.
    The job fails if a tree is missing or does not match the length of its text.
    """
    broadcast_vocab = trees.sparkSession.sparkContext.broadcast(vocabulary)

    def update_trees(
        text: pa.Array, chars: pa.Array, tokens: pa.Array, batch_edits: pa.Array
    ) -> pa.Array:
        chars = Ragged.from_list(chars)
        tokens = Ragged.from_list(tokens)
        texts, plans, dirty_texts = [], [], []
        for row, (old_text, row_edits) in enumerate(
            zip(text.to_pylist(), batch_edits.to_pylist())
        ):
            tree, content = (
                TokenTree(chars[row].tolist(), tokens[row].tolist()),
                old_text or "",
            )
            if tree.chars[1:2] != [len(content)]:
                raise ValueError("a row's token tree was not built from its text")
            normalized = _normalize_edits(row_edits or (), len(content))
            regions = tree.regions(normalized)
            texts.append(
                _patch_text(content, normalized, 0, len(content))
                if normalized
                else old_text
            )
            plans.append((tree, regions))
            dirty_texts.append(
                [
                    _patch_text(content, region.edits, region.start, region.stop)
                    for region in regions
                ]
            )
        to_encode = pa.array(
            [part for parts in dirty_texts for part in parts], pa.string()
        )
        new_leaves = iter(_encode_leaves(to_encode, broadcast_vocab.value, leaf_pieces))
        updated = [
            tree.replaced([(region, next(new_leaves)) for region in regions])
            for tree, regions in plans
        ]
        reencoded_chars = pa.array(
            [sum(map(len, parts)) for parts in dirty_texts], pa.int64()
        )
        return make_struct_array(
            text=pa.array(texts, pa.string()),
            **_build_tree_columns(updated),
            reencoded_chars=reencoded_chars,
        )

    return_schema = (
        f"text string, n_tokens bigint, tree {_TREE_SCHEMA}, reencoded_chars bigint"
    )
    update_udf = make_arrow_udf(trees.sparkSession, update_trees, return_schema)
    result = update_udf(F.make_valid_utf8("text"), "tree.chars", "tree.tokens", edits)
    return trees.withColumns(
        {name: result[name] for name in ("text", "n_tokens", "tree", "reencoded_chars")}
    )
