"""Batch tokenization of text using a Hugging Face ``tokenizers`` file."""

import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from axlehouse.llm.words import Ragged, utf8_strings, utf8_bytes

# Each worker caches the token ids of this many short text pieces, using about 70 MB.
CACHED_PIECES = 1_500_000
CACHED_PIECE_BYTES = 48
_CACHE_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})

_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,!?;:#$%&*)"'))

# Piecewise encoding is enabled only if it matches whole-text encoding on this sample.
_PROBE_TEXT = "It's a test, isn't it?  Two  spaces camelCase\n\nÉté 3.14, x.y\u00a0 ΟΔΟΣ \u0301z\t end. "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A serializable tokenizer for Spark tasks that appends ``end_id`` to every document."""

    definition: Broadcast
    end_id: int
    literal_specials: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, literal_specials: bool = True
    ) -> "DocumentTokenizer":
        """Load and broadcast the tokenizer definition at ``path``.

        If ``literal_specials`` is true, special tokens in the input are encoded as plain text.
        """
        definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        return cls(definition, end_id, literal_specials)

    @property
    def dtype(self) -> str:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return "<u2" if max(self._encoder.size - 1, self.end_id) < 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as little-endian uint32 token ids, terminated by ``end_id``."""
        ids = self._encoder.encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    @property
    def _encoder(self) -> "_Encoder":
        return _worker_encoder(self.definition.value, self.literal_specials)


class _Encoder:
    """An encoder that splits texts at safe token boundaries and tokenizes only uncached pieces."""

    def __init__(self, definition: str, literal_specials: bool):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self.size = self._tokenizer.get_vocab_size()
        self._known = _CACHE_SCHEMA.empty_table()

        # Precompute a translation table so plain words can skip normalization and pre-tokenization.
        letters = {
            char: self._spelled(char)
            for char in map(chr, range(0x530))
            if char.isalpha()
        }
        prefixes = {space: self._spelled(f"{space}a") for space in " \n"}
        self._spelling = {
            ord(char): mapped for char, mapped in letters.items() if mapped
        }
        letter_class = "".join(map(chr, self._spelling))
        prefix_pattern = "|".join(filter(prefixes.get, prefixes))
        self._spelling |= {
            ord(space): mapped[:-1] for space, mapped in prefixes.items() if mapped
        }
        self._is_plain_word = re.compile(
            f"(?:{prefix_pattern})?[a{letter_class}]+"
        ).fullmatch
        self._split_word = self._tokenizer.model.tokenize

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        self._by_piece = True
        if self.encode(pa.array([probe])).values.tobytes() != self._tokenized(probe):
            self._by_piece = False
            self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> Ragged:
        data = utf8_bytes(texts)
        is_split = np.zeros(len(data.values) + 1, bool)
        is_split[data.offsets] = True
        if self._by_piece:
            is_split[_safe_split_points(data.values)] = True
        splits = np.flatnonzero(is_split)
        pieces = utf8_strings(Ragged(data.values, splits)).dictionary_encode()
        ids = utf8_bytes(self._ids_of(pieces.dictionary).take(pieces.indices))
        return Ragged(
            ids.values.view("<u4"),
            ids.offsets[np.searchsorted(splits, data.offsets)] // 4,
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        # Build the hash table on the small side so it stays in the CPU cache during the scan.
        indices = pc.index_in(self._known["piece"], value_set=unique_pieces)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_pieces)), hits)
        pieces = unique_pieces.take(misses)
        new_entries = pa.table(
            [pieces, list(map(self._tokenized, pieces.to_pylist()))],
            schema=_CACHE_SCHEMA,
        )
        ids = pa.concat_tables([self._known.filter(indices.is_valid()), new_entries])[
            "ids"
        ]

        if len(self._known) > CACHED_PIECES or self._known["piece"].num_chunks > 256:
            # Evict the newest entries, since frequent pieces tend to be cached first.
            self._known = self._known[: CACHED_PIECES // 2].combine_chunks()
        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(pieces), CACHED_PIECE_BYTES)
        )
        self._known = pa.concat_tables([self._known, cacheable])
        return ids.combine_chunks().take(np.argsort(np.concatenate([hits, misses])))

    def _tokenized(self, piece: str) -> bytes:
        if self._by_piece and self._is_plain_word(piece):
            ids = [
                token.id for token in self._split_word(piece.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[
                0
            ].ids
        return array("I", ids).tobytes()

    def _spelled(self, text: str) -> str | None:
        """Return the normalized pre-token for ``text``, or None unless there is exactly one."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        pre_tokens = pre_tokenizer.pre_tokenize_str(text) if pre_tokenizer else []
        return pre_tokens[0][0] if len(pre_tokens) == 1 else None


_worker_encoder = lru_cache(maxsize=1)(_Encoder)


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace starts or punctuation follows a Latin letter."""
    candidates = np.flatnonzero(data[3:] <= ord("?")) + 3
    byte, prev1, prev2, prev3 = (data[candidates - lag] for lag in range(4))
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two bytes) or E1 to E3 (three bytes).
    after_word = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    # All characters with lead byte C3 are letters, except the multiplication and division signs.
    after_letter = ((prev1 | 0x20) - ord("a") < 26) | (prev2 == 0xC3) & (
        prev1 | 0x20 != 0xB7
    )
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    return candidates[is_whitespace & after_word | _IS_PUNCTUATION[byte] & after_letter]
