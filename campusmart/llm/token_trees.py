"""Incremental token counting: update counts after edits without re-encoding whole documents.

Each text is split into segments of whole pre-tokens, which a tokenizer encodes independently. Each document stores a
segment tree of their character and token counts. An edit looks up the affected segments by character offset. Only
those segments are re-encoded, and their ancestors' sums are updated.

Segments end between a word and the whitespace that follows it. This is a pre-token boundary both for tokenizers that
drop whitespace and for byte-level tokenizers that attach it to the next word.
"""

import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, zip_longest
from math import ceil
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.llm.rows import AliasedColumns, map_text_batches
from campusmart.llm.tokenizing import encoder_for
from campusmart.operators.aggregates import aggregate_by

SEGMENT_CHARS = 256

_BOUNDARY = re.compile(r"(?<=\S)[ \t-\r]")
_TREES_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
_EDITED_TREES_SCHEMA = f"{_TREES_SCHEMA}, token_change long, n_encoded_chars long"


def build_token_trees(
    docs: DataFrame, tokenizer: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Encode each document once and return ``doc_id``, ``text``, the serialized ``tree`` and ``n_tokens``.

    Null and empty texts have zero tokens, and long texts just produce deeper trees. Every row gets its own tree, even
    if its id is null or duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    aliased = AliasedColumns(docs)
    texts_df = aliased.rows.select(
        aliased["doc_id"].cast("long").alias("doc_id"),
        aliased["text"].cast("string").alias("text"),
    )
    return map_text_batches(
        texts_df, partial(_build_batch, tokenizer, segment_chars), _TREES_SCHEMA
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer: str,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply edits to the output of ``build_token_trees``, adding ``token_change`` and ``n_encoded_chars``.

    An edit replaces ``length`` characters at ``start``, a zero-based offset into the unedited text, with
    ``replacement``. A document's edits are applied in ``(start, length, replacement)`` order; if two overlap, the later
    one starts where the earlier one ends. Ranges are clamped to the text, null numbers are treated as 0, and null
    strings as empty. Duplicate edits are each applied.

    An edit applies to every row with its ``doc_id`` and is ignored if that id is null or unmatched. Rows without edits
    are unchanged, and only the segments around each edit are re-encoded. Other columns are ignored. If ``trees`` is
    empty, so is the result.
    """
    aliased_edits = AliasedColumns(edits)
    aliased_trees = AliasedColumns(trees)
    edit_struct = F.struct(
        *(
            F.coalesce(aliased_edits[name].cast("long"), F.lit(0)).alias(name)
            for name in ("start", "length")
        ),
        F.coalesce(aliased_edits["replacement"], F.lit("")).alias("replacement"),
    )
    edits_by_doc_df = aggregate_by(
        aliased_edits.rows.withColumn("doc_id", aliased_edits["doc_id"]),
        ["doc_id"],
        edits=F.collect_list(edit_struct),
    )
    trees_df = aliased_trees.rows.select(
        *(aliased_trees[name].alias(name) for name in ("doc_id", "text", "tree"))
    )
    joined_df = trees_df.join(
        edits_by_doc_df.hint("shuffle_hash"), "doc_id", "left"
    ).withColumn("edits", F.sort_array("edits"))
    return map_text_batches(
        joined_df, partial(_edit_batch, tokenizer, segment_chars), _EDITED_TREES_SCHEMA
    )


class Leaf(NamedTuple):
    """The character and token counts of a segment."""

    chars: int
    tokens: int


class SegmentTree:
    """An array-backed segment tree of character and token counts. Node 1 is the root; node n has children 2n, 2n+1."""

    def __init__(self, stored: bytes) -> None:
        self._chars = array("I", stored[: len(stored) // 2])
        self._tokens = array("I", stored[len(stored) // 2 :])
        self._width = len(self._chars) // 2

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> Self:
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        buffer = array("I")
        for sizes in (
            [leaf.chars for leaf in leaves],
            [leaf.tokens for leaf in leaves],
        ):
            sums = [0] * width + sizes + [0] * (width - len(leaves))
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
            buffer.extend(sums)
        return cls(buffer.tobytes())

    def __bytes__(self) -> bytes:
        return self._chars.tobytes() + self._tokens.tobytes()

    @property
    def tokens(self) -> int:
        """The total token count of the text."""
        return self._tokens[1]

    def leaves(self) -> list[Leaf]:
        """Return all leaves in order, including empty ones."""
        return list(map(Leaf, self._chars[self._width :], self._tokens[self._width :]))

    def find(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and stop of the leaf containing a character offset, clamped to the text."""
        offset = min(max(offset, 0), self._chars[1] - 1)
        node = 1
        start = 0
        while node < self._width:
            node *= 2
            if offset >= start + self._chars[node]:
                node, start = node + 1, start + self._chars[node]
        return node - self._width, start, start + self._chars[node]

    def update(self, index: int, leaf: Leaf) -> None:
        """Replace a leaf and update its ancestors' sums."""
        node = self._width + index
        char_delta = leaf.chars - self._chars[node]
        token_delta = leaf.tokens - self._tokens[node]
        while node:
            self._chars[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2


@dataclass
class _EditRegion:
    """Leaves ``first:stop``, covering characters ``start:end``. ``parts`` holds the edited text up to offset ``done``."""

    first: int
    stop: int
    start: int
    end: int
    done: int
    parts: list[str]


def _split_segments(text: str, min_chars: int) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _BOUNDARY.search(text, start + min_chars)
        stop = boundary.start() if boundary else len(text)
        yield text[start:stop]
        start = stop


def _build_leaves(tokenizer: str, segments: list[str]) -> Iterator[Leaf]:
    token_counts = encoder_for(tokenizer).count(pa.array(segments, pa.string()))
    return map(Leaf, map(len, segments), token_counts.tolist())


def _build_batch(
    tokenizer: str, segment_chars: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    texts = docs["text"].fill_null("").to_pylist()
    segments_by_doc = [list(_split_segments(text, segment_chars)) for text in texts]
    leaves = _build_leaves(
        tokenizer, [segment for segments in segments_by_doc for segment in segments]
    )
    trees = [
        SegmentTree.over(list(islice(leaves, len(segments))))
        for segments in segments_by_doc
    ]
    return _to_record_batch(docs["doc_id"], docs["text"], trees)


def _edit_batch(
    tokenizer: str, segment_chars: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    trees = list(map(SegmentTree, docs["tree"].to_pylist()))
    tokens_before = [tree.tokens for tree in trees]
    rows = zip(docs["text"].to_pylist(), trees, docs["edits"].to_pylist(), strict=True)
    texts, updates_by_doc = zip(
        *(
            _apply_text_edits(text, tree, edits, segment_chars)
            for text, tree, edits in rows
        ),
        strict=True,
    )
    leaves = _build_leaves(
        tokenizer,
        [
            segment
            for updates in updates_by_doc
            for segments in updates.values()
            for segment in segments
        ],
    )
    trees = [
        _replace_leaves(
            tree,
            {
                leaf_range: list(islice(leaves, len(segments)))
                for leaf_range, segments in updates.items()
            },
        )
        for tree, updates in zip(trees, updates_by_doc, strict=True)
    ]
    encoded_chars = [
        sum(len(segment) for segments in updates.values() for segment in segments)
        for updates in updates_by_doc
    ]
    token_deltas = [
        tree.tokens - before for tree, before in zip(trees, tokens_before, strict=True)
    ]
    return _to_record_batch(
        docs["doc_id"],
        pa.array(texts, pa.string()),
        trees,
        token_change=token_deltas,
        n_encoded_chars=encoded_chars,
    )


def _apply_text_edits(
    text: str | None, tree: SegmentTree, edits: list[dict] | None, segment_chars: int
) -> tuple[str | None, dict[range, list[str]]]:
    """Return the edited text and a mapping from each affected leaf range to its replacement segments."""
    if not edits:
        return text, {}
    text = text or ""
    parts = []
    cursor = 0
    updates = {}
    for region in _find_affected_regions(text, tree, edits):
        rewritten = "".join(region.parts) + text[region.done : region.end]
        # Let segments grow to twice the target size before adding leaves, which requires rebuilding the tree.
        chars_per_leaf = max(
            segment_chars, ceil(len(rewritten) / (region.stop - region.first))
        )
        segments = _split_segments(
            rewritten,
            chars_per_leaf if chars_per_leaf <= 2 * segment_chars else segment_chars,
        )
        updates[range(region.first, region.stop)] = list(segments)
        parts += [text[cursor : region.start], rewritten]
        cursor = region.end
    return "".join(parts) + text[cursor:], updates


def _find_affected_regions(
    text: str, tree: SegmentTree, edits: list[dict]
) -> list[_EditRegion]:
    """Group edits into non-overlapping regions of affected leaves.

    A segment boundary depends on the characters on both sides, so each edit affects one extra character at each end.
    """
    regions, stop = [], 0
    for edit in edits:
        start = min(max(edit["start"], stop), len(text))
        stop = min(max(edit["start"] + edit["length"], start), len(text))
        (first_leaf, region_start, _), (last_leaf, _, region_end) = tree.find(
            start - 1
        ), tree.find(stop)
        if not regions or first_leaf >= regions[-1].stop:
            regions.append(
                _EditRegion(
                    first_leaf, first_leaf, region_start, region_start, region_start, []
                )
            )
        region = regions[-1]
        region.parts += [text[region.done : start], edit["replacement"]]
        region.stop, region.end, region.done = last_leaf + 1, region_end, stop
    return regions


def _replace_leaves(tree: SegmentTree, updates: dict[range, list[Leaf]]) -> SegmentTree:
    """Update the tree in place if all new leaves fit. Otherwise rebuild it from the counts, without re-encoding."""
    if all(
        len(new_leaves) <= len(leaf_range) for leaf_range, new_leaves in updates.items()
    ):
        for leaf_range, new_leaves in updates.items():
            for index, leaf in zip_longest(
                leaf_range, new_leaves, fillvalue=Leaf(0, 0)
            ):
                tree.update(index, leaf)
        return tree
    leaves = tree.leaves()
    for leaf_range, new_leaves in reversed(updates.items()):
        leaves[leaf_range.start : leaf_range.stop] = new_leaves
    return SegmentTree.over([leaf for leaf in leaves if leaf.chars])


def _to_record_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    trees: list[SegmentTree],
    **extra_columns: list[int],
) -> pa.RecordBatch:
    serialized_trees = pa.array(map(bytes, trees), pa.binary())
    token_counts = [tree.tokens for tree in trees]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "tree": serialized_trees,
            "n_tokens": token_counts,
            **extra_columns,
        }
    )
