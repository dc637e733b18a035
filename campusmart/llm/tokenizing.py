"""Batch tokenization and token counting with a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from campusmart.llm.arrays import counts_to_offsets, from_binary, to_binary
from campusmart.llm.rows import AliasedColumns, add_library_to_worker_path
from campusmart.llm.words import slices, split_after_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each worker's word cache is bounded: 32 MB of hash slots, 40 MB of token ids, and about as much for the words.
CACHE_SLOTS = 1 << 23
CACHE_IDS = 10 << 20

_PROBE_TEXT = " It's  1,024\tkm\r\nfrom the\x0bsea .\x0cÉtés.\n\nof the "

# Punctuation that most tokenizers never merge with the preceding letter.
_PUNCTUATION = '!"#$%&()*,./:;?'

# A plain word is a space followed by Latin letters. Most tokenizers normalize it per character and do not pre-split it.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = re.compile(f" [{_LETTERS}]+")
_PROBE_WORDS = [
    " the",
    " The",
    " THE",
    " iPhone",
    " Straße",
    f" {_LETTERS * 9}",
    *(f" {letter}" for letter in _LETTERS),
]
_PER_CHAR_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` (default ``$TOKENIZER_DIR``). The file must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _BinaryList:
    """An append-only list of binary values, far more compact than Python objects. Index 0 is the empty value."""

    def __init__(self) -> None:
        self._bytes = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def size(self) -> int:
        return len(self._bytes)

    def extend(self, values: pa.Array) -> None:
        buffer, offsets = from_binary(values, np.uint8)
        self._offsets.extend((offsets[1:] + self.size).tolist())
        self._bytes.extend(buffer.data)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class Encoder:
    """A caching encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False)``. Null texts have no tokens.

    Most tokenizers never merge a word with trailing whitespace, so each word can be encoded independently along with
    its leading whitespace. Most words in a corpus are repeats, so only cache misses are encoded. The hash only selects
    a slot: cached ids are used only if the cached word matches byte for byte, so collisions are safe.

    When the tokenizer allows it, punctuation is cached separately from the preceding word, and uncached plain words go
    straight to the tokenizer's model, since normalization and pre-tokenization would dominate the runtime.
    """

    def __init__(
        self, path: str, slots: int = CACHE_SLOTS, pool_size: int = CACHE_IDS
    ) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slot_count = slots
        self._most_bytes = 4 * pool_size
        self._forget()
        self._by_word = self._may_cut(_PROBE_TEXT)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = "".join(
            char for char in _PUNCTUATION if char not in "".join(added_tokens)
        )
        probe_text = "".join(
            f" the{char} End{char * 3}\na{char}'s{char}b" for char in punctuation
        )
        self._respelling = _respelling(self._tokenizer)
        self._marks = (
            punctuation.encode()
            if self._respelling and self._may_cut(probe_text, punctuation.encode())
            else b""
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            return self._encode_whole(texts)
        words, text_offsets = split_after_words(texts, self._marks)
        dict_encoded = words.dictionary_encode()
        ids, word_offsets = from_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices), np.uint32
        )
        return ids, word_offsets[text_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(self.encode(texts)[1])

    def _may_cut(self, text: str, punctuation: bytes = b"") -> bool:
        probe = pa.array([text])
        return np.array_equal(
            self._encode_whole(probe)[0],
            self._encode_whole(split_after_words(probe, punctuation)[0])[0],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(self._ids_of(_decode_texts(texts)))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._respelling:
            return self._encode_whole(words)
        decoded = _decode_texts(words)
        tokenize = self._tokenizer.model.tokenize
        non_plain_words = [word for word in decoded if not _PLAIN_WORD.fullmatch(word)]
        ids_by_word = dict(
            zip(non_plain_words, self._ids_of(non_plain_words), strict=True)
        )

        def encode_plain_word(word: str) -> list[int]:
            return [token.id for token in tokenize(word.translate(self._respelling))]

        return _flatten_ids(
            [
                ids_by_word[word] if word in ids_by_word else encode_plain_word(word)
                for word in decoded
            ]
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        self._slots, self._spellings, self._ids = (
            np.zeros(self._slot_count, np.int32),
            _BinaryList(),
            _BinaryList(),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, one binary value per word, encoding and caching any misses."""
        if max(self._spellings.size, self._ids.size) > self._most_bytes:
            self._forget()
        slots = (
            np.fromiter(map(xxh3_64_intdigest, _as_bytes(words)), np.uint64)
            % self._slot_count
        )
        entries = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._spellings.take(entries), words)
        ).to_numpy()
        new_words = words.take(misses)
        new_ids = to_binary(*self._encode_words(new_words))
        first_entry = len(self._spellings)
        self._spellings.extend(new_words)
        self._ids.extend(new_ids)
        self._slots[slots[misses]] = entries[misses] = np.arange(
            first_entry, first_entry + len(misses)
        )
        return self._ids.take(entries)


def _respelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a ``str.translate`` table from plain words to model input, or return None if that is context-dependent."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.single_word or set(token.content) <= {" ", *_LETTERS}
        for token in added_tokens
    ):
        return None
    if not tokenizer.pre_tokenizer or not _is_per_char_normalizer(
        json.loads(tokenizer.to_str())["normalizer"]
    ):
        return None
    prefix = "".join(pre_tokenize(" a"))
    table = {
        ord(letter): "".join(pre_tokenize(f" a{letter}")).removeprefix(prefix)
        for letter in _LETTERS
    }
    table[ord(" ")] = prefix.removesuffix(table[ord("a")])
    matches_probes = all(
        pre_tokenize(word) == [word.translate(table)] for word in _PROBE_WORDS
    )
    return (
        table
        if matches_probes
        and all(pre_tokenize(f" a{char}")[0] == prefix for char in _PUNCTUATION)
        else None
    )


def _is_per_char_normalizer(normalizer: dict | None) -> bool:
    """Return whether a normalizer config from a tokenizer file transforms each Latin letter independently."""
    match normalizer:
        case {"type": "Sequence", "normalizers": steps}:
            return all(map(_is_per_char_normalizer, steps))
        case None | {"type": "Replace", "pattern": {"Regex": r"\s+"}}:
            return True
    return normalizer["type"] in _PER_CHAR_NORMALIZERS


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
        np.fromiter(map(len, ids), np.int64)
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in _as_bytes(texts)]


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the per-worker encoder, whose word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of ``text`` (0 if null or empty).

    Long texts are not truncated, and duplicate rows are counted independently. Other columns are preserved, and empty
    input gives empty output.
    """

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(encoder_for(tokenizer_path).count(texts[chunk]))
                for chunk in slices(texts)
            ]
        )

    add_library_to_worker_path(docs.sparkSession)
    aliased = AliasedColumns(docs)
    return aliased.restore(
        aliased.rows, n_tokens=count_tokens(aliased["text"].cast("string"))
    )
