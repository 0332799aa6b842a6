"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dataproof.llm.support.arrays import lengths_to_offsets, concat_ranges
from dataproof.llm.support.tasks import cache_per_worker
from dataproof.llm.support.words import split_words

# Per-worker cache limits for words and their token ids, about 100 MB in total.
_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 10 << 20
_TEXTS_PER_CALL = 2_000
_WORDS_PER_TEXT = 200
_SEPARATOR = b" \x01 "

# Contains every ASCII whitespace character between words, numbers and punctuation.
_SPACING_PROBE = " It's  one\tof the\n\n12 3,\vfew\f- -\r\ncafés . "


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer file, which is only needed on the driver, and the end-of-document id.

    With `plain_specials`, special token strings in the input are encoded as ordinary text, so no
    input can produce a special token's id.
    """

    tokenizer_file: str
    end_id: int
    plain_specials: bool = False

    def for_tasks(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a getter that tasks call to access their worker's cached encoder."""
        tokenizer_json = Path(self.tokenizer_file).read_text("utf-8")
        return cache_per_worker(
            spark, lambda: Encoder(tokenizer_json, self.end_id, self.plain_specials)
        )


class Encoder:
    """Encodes whole texts, caching token ids per word if whitespace acts only as a delimiter."""

    def __init__(
        self, tokenizer_json: str, end_id: int, plain_specials: bool = False
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        probe = _SPACING_PROBE.encode()
        self._by_word = np.array_equal(
            self._encode([probe])[0], self._encode(probe.split())[0]
        )
        self._mark = self._encode([_SEPARATOR])[0]
        self._pool = np.empty(_CACHE_IDS, np.uint32)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids and offsets of all texts, each terminated by the end id.

        Null texts are treated as empty.
        """
        if self._by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = self._encode(
                texts.fill_null("").cast(pa.large_binary()).to_pylist()
            )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                raw.decode(errors="replace")
                for raw in texts[start : start + _TEXTS_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-joined chunks, or individually if any yields the separator id."""
        if len(self._mark) == 1:
            starts = range(0, len(words), _WORDS_PER_TEXT)
            chunks = (words[start : start + _WORDS_PER_TEXT] for start in starts)
            ids = self._encode(
                [_SEPARATOR.join(chunk) + _SEPARATOR for chunk in chunks]
            )[0]
            if len(sep_idx := np.flatnonzero(ids == self._mark)) == len(words):
                return np.delete(ids, sep_idx), lengths_to_offsets(
                    np.diff(sep_idx, prepend=-1) - 1
                )
        return self._encode(words)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _CACHE_IDS:
            self._forget()
        words = split_words(texts)
        hashes = words.hashes()
        slots = (hashes % _CACHE_SLOTS).view(np.int64)
        entries = self._entries[slots]
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_idx]
        new_entries = self._learn(words.spelled(unique_misses), hashes[unique_misses])
        self._entries[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        ids = self._pool[concat_ranges(entries["start"], entries["count"])]
        return ids, lengths_to_offsets(entries["count"])[words.offsets]

    def _learn(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        ids, offsets = self._encode_words(words)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.concatenate([self._pool[:start], ids])
        self._pool[start : self._used] = ids
        fields = [hashes, start + offsets[:-1], np.diff(offsets)]
        return np.rec.fromarrays(fields, dtype=self._entries.dtype)

    def _forget(self) -> None:
        self._entries = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._used = 0
