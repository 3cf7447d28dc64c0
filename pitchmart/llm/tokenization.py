"""Batched byte-level BPE that produces the same token ids as the ``tokenizers`` library.

A byte-level BPE tokenizer splits text into *pre-tokens*, roughly words with their leading space, and merges bytes only
within each one. A corpus has far fewer distinct pre-tokens than words, so pre-tokenization is vectorized here, and the
library only encodes pre-tokens that are not already cached.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pitchmart.llm.arrays import to_binary_array, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
LETTER, NUMBER, OTHER, SPACE, UNSEEN = range(5)
MEMO_BYTES = 24 << 20


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Check a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``, and send it to the executors."""
    source = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    definition = source.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_token_options = any(
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or has_token_options
        or not is_plain_byte_level
    ):
        raise ValueError(f"{source} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> BatchTokenizer:
    """Load a tokenizer from its JSON definition. The instance and its pre-token cache are reused across tasks."""
    return BatchTokenizer(definition)


class BatchTokenizer:
    """Splits batches of texts into pre-tokens and encodes them as token ids."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        added_tokens = [
            token.content.encode()
            for token in self.library.get_added_tokens_decoder().values()
        ]
        self.added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self.ascii_kinds = bytes(self._kind(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        self.kinds = np.full(0x110000, UNSEEN, np.uint8)
        self.memo_keys = pa.array([], pa.large_binary())
        self.memo_ids = pa.array([], pa.large_list(pa.uint32()))

    def pre_tokens(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offsets into them."""
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        buffer = b"".join([*texts, b"\0\0\0"])
        data = np.frombuffer(buffer, np.uint8)
        char_classes = self._byte_kinds(buffer)
        added_spans = [
            offset + match.span()
            for text, offset in zip(texts, text_offsets)
            for match in self.added.finditer(text)
        ]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[text_offsets] = is_boundary[np.array(added_spans, np.int64)] = True

        is_split = is_boundary.copy()
        is_split[1:] |= char_classes[1:] != char_classes[:-1]
        # Split the last whitespace character before a word from its run, and attach it to the word if it is a space.
        last_space = np.flatnonzero(
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:]
        )
        is_split[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation
        is_split[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split)
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == letter) & ~is_boundary[matches + offset]
                ]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        for start, end in added_spans:
            is_split[start + 1 : end] = False

        split_offsets = np.flatnonzero(is_split[: text_offsets[-1] + 1])
        return to_binary_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, text_offsets)

    def merge(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Encode each pre-token as token ids with the ``tokenizers`` library."""
        strings = pre_tokens.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        return pa.array(
            [self.library.encode(s, add_special_tokens=False).ids for s in strings],
            self.memo_ids.type,
        )

    def piece_counts(self, pre_tokens: pa.Array) -> list[int]:
        """Count the BPE pieces in each pre-token with the ``tokenizers`` library."""
        strings = pre_tokens.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        return [len(self.library.encode(s, add_special_tokens=False)) for s in strings]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in order, and each text's offsets into them."""
        pre_tokens, offsets = self.pre_tokens(texts)
        distinct = pre_tokens.dictionary
        distinct_idx = pc.index_in(self.memo_keys, distinct).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct), -1)
        cache_idx[distinct_idx[distinct_idx >= 0]] = np.flatnonzero(distinct_idx >= 0)
        cache_misses = distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.memo_keys) + np.arange(len(cache_misses))
        encodings = pa.concat_arrays([self.memo_ids, self.merge(cache_misses)])
        if encodings.nbytes + self.memo_keys.nbytes + cache_misses.nbytes <= MEMO_BYTES:
            self.memo_keys, self.memo_ids = (
                pa.concat_arrays([self.memo_keys, cache_misses]),
                encodings,
            )
        ids = encodings.take(cache_idx).take(pre_tokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _byte_kinds(self, buffer: bytes) -> np.ndarray:
        data = np.frombuffer(buffer, np.uint8)
        char_classes = np.frombuffer(
            buffer.translate(self.ascii_kinds), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code in np.unique(codes[self.kinds[codes] == UNSEEN]):
            self.kinds[code] = self._kind(chr(code))
        char_classes[non_ascii] = np.repeat(
            self.kinds[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character with the library's pre-tokenizer, since its Unicode tables may differ from Python's."""
        for char_class, sample in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if (
                len(self.library.pre_tokenizer.pre_tokenize_str(sample + character))
                == 1
            ):
                return char_class
        return SPACE
