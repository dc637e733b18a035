"""Top-k search within one index segment, pruned by grouping documents on the query terms they match."""

from typing import NamedTuple

import numpy as np

from campusmart.llm.arrays import counts_to_offsets, ranges, run_start_mask

# Lookup table: entry [b, v] is 1 if byte value v has bit b set.
_BYTE_BITS = np.arange(256) >> np.arange(8)[:, None] & 1


class TopK:
    """The running top ``k`` documents. Ties go to the smallest sort key, stored as one column of ``names``."""

    def __init__(self, k: int, name_length: int) -> None:
        self.k = k
        self.scores = np.empty(0, np.int64)
        self.names = np.empty((name_length, 0), np.int64)

    @property
    def floor(self) -> int:
        """The minimum score a document needs to enter the top k."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, sort_keys: np.ndarray) -> None:
        """Merge candidate documents into the top k."""
        eligible = scores >= self.floor
        scores = np.concatenate([self.scores, scores[eligible]])
        sort_keys = np.hstack([self.names, sort_keys[:, eligible]])
        order = np.lexsort([*sort_keys[::-1], -scores])[: self.k]
        self.scores, self.names = scores[order], sort_keys[:, order]


class MaskGroups(NamedTuple):
    """Group g holds the documents ``members[bounds[g]:bounds[g + 1]]``, with score upper bound ``ceilings[g]``."""

    members: np.ndarray
    bounds: np.ndarray
    ceilings: np.ndarray


class IndexSegment:
    """An inverted index segment with one presence bitmap per term and an impact score for each set bit.

    Built from postings in document order. Impacts are stored in bit order, so a bit's rank (the number of set bits
    before it) is the index of its impact.
    """

    def __init__(
        self,
        size: int,
        vocab_size: int,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._size, self._words = size, -(-size // 64)
        self._bitmaps = np.zeros(vocab_size * self._words, np.uint64)
        word_indices, bit_masks = self._locate(terms, doc_indices)
        np.add.at(self._bitmaps, word_indices, bit_masks)
        self._bits_before = counts_to_offsets(np.bitwise_count(self._bitmaps))
        self._impacts = np.zeros(len(impacts) + 1, np.int64)
        self._impacts[self._ranks(word_indices, bit_masks)] = impacts
        self._ceilings = np.zeros(vocab_size, np.int64)
        np.maximum.at(self._ceilings, terms, impacts)

    def search(self, terms: np.ndarray, sort_keys: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with this segment's matches for ``terms`` and return the number of documents scored.

        Mask groups are scored by descending upper bound, in batches that double in size. The search stops once all
        remaining upper bounds are below the top-k threshold, since no document in those groups can qualify.
        """
        terms = terms[self._ceilings[terms] > 0]
        if self._ceilings[terms].sum() < top_k.floor:
            return 0
        members, offsets, upper_bounds = self.group_by_mask(terms)
        queue = np.flatnonzero(upper_bounds >= top_k.floor)
        queue = queue[np.argsort(-upper_bounds[queue])]
        batch_size = top_k.k
        n_scored = 0
        while len(queue):
            batch = queue[:batch_size]
            queue = queue[batch_size:]
            doc_indices = members[
                ranges(offsets[batch], offsets[batch + 1] - offsets[batch])
            ]
            top_k.offer(self.scores(terms, doc_indices), sort_keys[:, doc_indices])
            queue = queue[upper_bounds[queue] >= top_k.floor]
            batch_size = 2 * batch_size
            n_scored = n_scored + len(doc_indices)
        return n_scored

    def group_by_mask(self, terms: np.ndarray) -> MaskGroups:
        """Transpose the term bitmaps into per-document masks (one row per byte) and group documents by mask."""
        bitmaps = self._bitmaps.reshape(-1, self._words)[terms].astype(
            "<u8", copy=False
        )
        present = np.unpackbits(
            bitmaps.view(np.uint8), axis=1, count=self._size, bitorder="little"
        )
        masks = np.zeros((-(-len(terms) // 8), self._size), np.uint8)
        for bit in range(8):
            masks[: len(present[bit::8])] |= present[bit::8] << bit
        members = np.lexsort(masks)
        group_starts = np.flatnonzero(run_start_mask(*masks.take(members, axis=1)))
        byte_upper_bounds = (
            np.pad(self._ceilings[terms], (0, -len(terms) % 8)).reshape(-1, 8)
            @ _BYTE_BITS
        )
        upper_bounds = sum(
            map(np.take, byte_upper_bounds, masks.take(members[group_starts], axis=1))
        )
        return MaskGroups(members, np.append(group_starts, self._size), upper_bounds)

    def scores(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the exact score of each given document."""
        word_indices, bit_masks = self._locate(terms[:, None], doc_indices)
        return np.where(
            self._bitmaps[word_indices] & bit_masks,
            self._impacts[self._ranks(word_indices, bit_masks)],
            0,
        ).sum(axis=0)

    def _locate(
        self, terms: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return terms.astype(np.int64) * self._words + (doc_indices >> 6), 1 << (
            doc_indices & 63
        ).astype(np.uint64)

    def _ranks(self, word_indices: np.ndarray, bit_masks: np.ndarray) -> np.ndarray:
        return self._bits_before[word_indices] + np.bitwise_count(
            self._bitmaps[word_indices] & (bit_masks - 1)
        )
