"""Vectorized tokenization of text batches into words or search terms."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FOLD_ASCII = bytes.maketrans(
    string.ascii_uppercase.encode() + _ASCII_SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_ASCII_SEPARATORS),
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def through(self, lookup_table: np.ndarray) -> "Ragged":
        """Replace each value with its entry in ``lookup_table``, preserving row boundaries."""
        return Ragged(lookup_table[self.values], self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ragged(arrays: Sequence[Ragged]) -> Ragged:
    """Concatenate the rows of all ``arrays``."""
    lengths = np.concatenate([array.lengths for array in arrays])
    return Ragged(
        np.concatenate([array.values for array in arrays]), lengths_to_offsets(lengths)
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(strings: pa.Array) -> Ragged:
    """Return a view of the UTF-8 bytes of an Arrow string array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def utf8_strings(data: Ragged) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes; the inverse of :func:`utf8_bytes`."""
    buffers = [None, pa.py_buffer(data.offsets), pa.py_buffer(data.values)]
    return pa.Array.from_buffers(pa.large_string(), len(data), buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def split_terms(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Tokenize into lowercase terms without punctuation; return term indices and the vocabulary."""
    data = utf8_bytes(texts)
    normalized = np.frombuffer(bytearray(data.values).translate(_FOLD_ASCII), np.uint8)
    _blank_wide_punctuation(normalized)
    terms, offsets = split_words(utf8_strings(Ragged(normalized, data.offsets)))
    encoded = terms.dictionary_encode()
    return Ragged(encoded.indices.to_numpy(), offsets), pc.utf8_lower(
        encoded.dictionary
    )


def _blank_wide_punctuation(data: np.ndarray) -> None:
    """Replace multi-byte punctuation with spaces, in place.

    Covers U+0080 to U+00BF (Latin-1 symbols), U+2000 to U+203F and U+3000 to U+303F.
    """
    latin1 = np.flatnonzero(data == 0xC2)
    candidates = np.flatnonzero(data | 1 == 0xE3)
    punct = candidates[data[candidates + 1] == 0x80]
    data[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = ord(" ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash each text's words without normalizing them."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return Ragged(encoded.indices.to_numpy(), offsets).through(
        hash_strings(encoded.dictionary)
    )


def term_hashes(texts: pa.Array) -> Ragged:
    """Hash each text's normalized terms."""
    terms, vocabulary = split_terms(texts)
    return terms.through(hash_strings(vocabulary))


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words between consecutive ``offsets`` into space-separated texts."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of every sliding window of ``width`` values.

    ``base`` must be odd so that it has a modular inverse. All hashes can then be derived from one
    prefix sum, regardless of the width.
    """
    powers = np.full(len(values), base, np.uint64).cumprod()
    inverse_powers = np.full(len(values), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * inverse_powers)]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]
