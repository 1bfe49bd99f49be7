"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicstar.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    salt_hashes,
)

SPACE = ord(" ")
_CHUNK_BYTES = 8


def _build_translation_table(word_pattern: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps non-word bytes to spaces."""
    lowered = (bytes([code]).lower() for code in range(256))
    return b"".join(byte if re.match(word_pattern, byte) else b" " for byte in lowered)


# Translation tables that define word characters. Non-ASCII characters are always included.
NON_SPACE = _build_translation_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[0-9a-z\x80-\xFF]")
LETTERS = _build_translation_table(rb"[a-z\x80-\xFF]")


def to_utf8_bytes(texts: pa.Array, fold_case: bool = False) -> list[bytes]:
    """Return each text as UTF-8 bytes, empty for null. ``fold_case`` lower-cases all scripts."""
    if fold_case:
        texts = pc.utf8_lower(texts)
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view of ``data`` with one little-endian number starting at each byte offset."""
    width = np.dtype(dtype).itemsize
    return np.ndarray(len(data) - width + 1, dtype, data, strides=1)


def concat_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return one buffer of space-prefixed texts with trailing padding, and the text offsets."""
    data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
    return data, lengths_to_offsets([len(text) + 1 for text in texts])


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words. Callers must skip n-grams that span two texts."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


class TokenizedTexts:
    """A batch of tokenised texts. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = NON_SPACE):
        raw, self.text_bounds = concat_texts(texts)
        self.data = raw.translate(alphabet)
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_byte_view(self.data, "<u8")
        sizes = self.ends - self.starts

        def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(_CHUNK_BYTES - bytes_left, 0).astype(np.uint64)
            return mix64(salt_hashes(chunks[offsets] << excess_bits, bytes_left))

        hashes = hash_chunks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > _CHUNK_BYTES)
        extra_chunks = (sizes[long_words] - 1) // _CHUNK_BYTES
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = _CHUNK_BYTES * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
            ),
        )
        hashes[long_words] = mix64(hashes[long_words])
        return hashes

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles, in order, and the per-text offsets.

        A text with at least one word but fewer than ``length`` yields one shingle of all its words.
        """
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_bounds = lengths_to_offsets(self.counts + length)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], self.counts)] = self.hashes()
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        return ngram_hashes(padded, length)[
            concat_ranges(padded_bounds[:-1], counts)
        ], lengths_to_offsets(counts)
