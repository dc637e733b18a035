"""Order MinHash sketches, based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

A k-mer is a sequence of k consecutive words. Each is labelled with its occurrence number in the text, so repeats count.
Each LSH table ranks the labelled k-mers by a random hash and lists the lowest-ranked few in text order as the
signature. Two texts have the same signature only if they contain those k-mers in the same order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campusmart.llm.arrays import (
    is_in,
    counts_to_offsets,
    splitmix64,
    odd_hash_multiplier,
    ranges,
    rolling_hashes,
    run_start_mask,
)
from campusmart.llm.words import Words

_POSITION_MASK = 0xFFFFFFF
_TAKEN_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash LSH configuration for near-duplicate search.

    Each text gets ``tables`` signatures of ``minima`` k-mers, each ``shingle_words`` words long. Two texts are a
    candidate pair if any table's signatures match. They are near duplicates if ``1 - word_edit_distance / max_length``
    is at least ``similarity``. Texts that share a fraction J of their combined k-mers, in the same order, become
    candidates with probability ``1 - (1 - J^minima)^tables``.

    The defaults are tuned for the similarity threshold. An edit changes at most two bigrams, so at 0.8 J is at least
    3/7 wherever the edits fall, giving 99.96% recall; at 0.85 fewer than one pair in a million is missed. Longer
    k-mers are unsuitable: editing every fifth word changes every 5-gram.
    """

    similarity: float = 0.8
    shingle_words: int = 2
    minima: int = 3
    tables: int = 96
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0.5 < self.similarity <= 1
            or min(self.shingle_words, self.minima, self.tables) < 1
        ):
            raise ValueError(
                "The similarity must be above 0.5 and at most 1, and all sizes positive"
            )

    def buckets(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return LSH bucket hashes with shape (texts, tables). Text t is ``word_hashes[offsets[t]:offsets[t + 1]]``."""
        # Pad both ends so that even a five-word text has enough k-mers unaffected by an edit.
        kmers, offsets = hash_labelled_kmers(
            word_hashes, offsets, self.shingle_words, edges=self.shingle_words - 1
        )
        positions = np.arange(len(kmers), dtype=np.uint64)
        kmer_counts = np.diff(offsets)
        buckets = np.empty((len(kmer_counts), self.tables), np.uint64)
        for table in range(self.tables):
            # Pack each k-mer's position into the low bits of its rank, so the minimum also gives the argmin.
            multiplier = odd_hash_multiplier(self.seed * self.tables + table)
            ranks = kmers * multiplier
            ranks &= _TAKEN_SENTINEL ^ _POSITION_MASK
            ranks |= positions
            min_positions = np.empty((self.minima, len(kmer_counts)), np.int64)
            for i in range(self.minima):
                argmins = (
                    np.minimum.reduceat(ranks, offsets[:-1]) & _POSITION_MASK
                ).view(np.int64)
                min_positions[i] = np.where(i < kmer_counts, argmins, offsets[:-1])
                ranks[min_positions[i]] = _TAKEN_SENTINEL
            bucket = np.full(len(kmer_counts), multiplier, np.uint64)
            for kmer in kmers[np.sort(min_positions, axis=0)]:
                bucket = splitmix64(bucket ^ kmer)
            buckets[:, table] = bucket
        return buckets.view(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each lowercased word, and each text's offsets into the hash array."""
    words = Words(pc.utf8_lower(texts))
    return words.hashes().astype(np.uint32), words.bounds


def hash_labelled_kmers(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int, edges: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence-labelled k-mer hashes in text order, and each text's offsets into the hash array.

    Each text gets ``edges`` padding tokens at both ends, plus more if needed to produce at least one k-mer.
    """
    word_counts = np.diff(offsets)
    kmer_counts = np.maximum(word_counts + 2 * edges - width + 1, 1)
    padded_offsets = counts_to_offsets(kmer_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1] + edges, word_counts)] = splitmix64(
        word_hashes.astype(np.uint64) + 1
    )
    kmers = rolling_hashes(padded, width)[ranges(padded_offsets[:-1], kmer_counts)]

    per_text_keys = kmers ^ np.repeat(
        splitmix64(np.arange(len(word_counts), dtype=np.uint64)), kmer_counts
    )
    sorted_keys = np.sort(per_text_keys)
    duplicate_idx = np.flatnonzero(
        is_in(per_text_keys, sorted_keys[~run_start_mask(sorted_keys)])
    )
    duplicate_idx = duplicate_idx[
        np.argsort(per_text_keys[duplicate_idx], kind="stable")
    ]
    ordinals = np.arange(len(duplicate_idx), dtype=np.uint64)
    occurrences = ordinals - np.maximum.accumulate(
        ordinals * run_start_mask(per_text_keys[duplicate_idx])
    )
    kmers[duplicate_idx] = np.where(
        occurrences > 0,
        splitmix64(kmers[duplicate_idx] + occurrences),
        kmers[duplicate_idx],
    )
    return kmers, counts_to_offsets(kmer_counts)
