"""Vectorized word operations on batches of texts. A word is a run of bytes other than ASCII whitespace."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from campusmart.llm.arrays import (
    counts_to_offsets,
    from_binary,
    splitmix64,
    odd_hash_multiplier,
    ranges,
    run_start_mask,
    duplicate_mask,
    to_binary,
)

SLICE_BYTES = 1 << 20

# Appended to each text to terminate its last word and allow any word to be read eight bytes at a time.
_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character in any Unicode version."""
    table = np.zeros((256, 256), bool)
    for space in [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\N{MONGOLIAN VOWEL SEPARATOR}",
    ]:
        *leading, last = space.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``SLICE_BYTES`` each, or more if a slice ends with a long text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // SLICE_BYTES)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_after_words(
    texts: pa.Array, punctuation: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts after each word and return the pieces and each text's offsets into them.

    Runs of whitespace are never split. Texts are also split between an ASCII letter and any byte in ``punctuation``.
    """
    data, text_offsets = from_binary(texts.cast(pa.binary()).fill_null(b""), np.uint8)
    spaces = np.flatnonzero(_is_ascii_whitespace(data[1:])) + 1
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces[~_WHITESPACE_SUFFIX_TABLE[data[spaces - 2], data[spaces - 1]]]] = (
        is_split[text_offsets]
    ) = True
    if punctuation:
        is_punctuation = (
            data[1:]
            .tobytes()
            .translate(bytes(byte in punctuation for byte in range(256)))
        )
        prev_indices = np.flatnonzero(np.frombuffer(is_punctuation, bool))
        is_split[prev_indices[(data[prev_indices] | 32) - ord("a") < 26] + 1] = True
    split_offsets = np.flatnonzero(is_split)
    return to_binary(data, split_offsets), np.searchsorted(split_offsets, text_offsets)


def _is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - 9 < 5)


class Words:
    """A flat index of the words in a batch. Text t has words ``bounds[t]:bounds[t + 1]``; null texts have none."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", _PADDING
        )
        self._bytes, self._text_bounds = from_binary(padded, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(_is_ascii_whitespace(self._bytes), prepend=True)
        )
        self._starts = boundaries[0::2].copy()
        self._stops = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``width`` words within their text."""
        return np.arange(len(self)) <= np.repeat(self.bounds[1:] - width, self.counts)

    def hashes(self) -> np.ndarray:
        """Return a fast 64-bit hash of each word. It is not collision-resistant, so matches must be verified."""
        lengths = self._stops - self._starts
        uint64_view = np.ndarray(
            max(len(self._bytes) - 7, 0), "<u8", self._bytes, strides=(1,)
        )
        hashes = lengths.astype(np.uint64) * odd_hash_multiplier(0)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = splitmix64(
                hashes[pending] ^ (uint64_view[self._starts[pending] + offset] & masks)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return hashes

    def spelled(self, word_indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        starts = self._starts[word_indices]
        return (
            self._bytes[ranges(starts, self._stops[word_indices] - starts + 1)]
            .tobytes()
            .split()
        )

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes spanned by each half-open word range ``start:stop``."""
        data = self._bytes.tobytes()
        spans = zip(self._starts[starts].tolist(), self._stops[stops - 1].tolist())
        return pa.array(
            (data[start:stop] for start, stop in spans), pa.binary(), size=len(starts)
        )

    def repeats(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Flag each window at the ascending ``positions`` whose words exactly match an earlier one of those windows."""
        if not len(positions):
            return np.zeros(0, bool)
        segment_lengths = np.minimum(
            np.diff(positions, append=positions[-1] + width), width
        )
        words_and_gaps = to_binary(
            self._bytes, np.column_stack([self._starts, self._stops]).ravel()
        )
        word_ids = (
            words_and_gaps.take(2 * ranges(positions, segment_lengths))
            .dictionary_encode()
            .indices.to_numpy()
        )
        windows = sliding_window_view(word_ids, width)[
            counts_to_offsets(segment_lengths)[:-1]
        ]
        return duplicate_mask(
            to_binary(windows.ravel(), np.arange(len(windows) + 1) * width)
        )

    def texts_without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the texts with the ascending word ranges ``start:stop`` and their trailing whitespace removed."""
        text_stops = self._text_bounds[self.text_of(starts) + 1] - len(_PADDING)
        byte_starts = self._starts[starts]
        byte_stops = np.minimum(
            np.append(self._starts, len(self._bytes))[stops], text_stops
        )
        run_lengths = np.diff(
            np.column_stack([byte_starts, byte_stops]).ravel(),
            prepend=0,
            append=len(self._bytes),
        )
        retained_bytes = self._bytes[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        offset_shifts = counts_to_offsets(byte_stops - byte_starts)[
            np.searchsorted(byte_starts, self._text_bounds)
        ]
        padded = to_binary(retained_bytes, self._text_bounds - offset_shifts)
        return pc.binary_slice(padded, 0, -len(_PADDING)).view(pa.string())
