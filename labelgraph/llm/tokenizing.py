"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from labelgraph.llm import arrays

MAX_REMEMBERED_BYTES = 48 << 20
WORDS_PER_STRING = 64
STRINGS_PER_CALL = 256
SENTENCE_ENDS = (".", "!", "?", "。", "！", "？")


def _build_byte_mask(*byte_groups: bytes | range) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(chain(*byte_groups))] = True
    return mask


# Bytes that never start a whitespace character in UTF-8.
NON_SPACE_MASK = _build_byte_mask(
    range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5)
)
LETTER_MASK = _build_byte_mask(
    range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)
)
WORD_TERMINATOR_MASK = _build_byte_mask(b".,\n")


def _supports_word_splitting(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never span `_pretokenize` boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_spanning_tokens = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,\n")
        for token in config["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or has_spanning_tokens
    )


def concat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offset of each string."""
    data = b"".join(strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    return np.frombuffer(data, np.uint8), arrays.offsets(
        pc.binary_length(strings).to_numpy()
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each space that is followed by a `NON_SPACE_MASK` byte in the same string."""
    mask = np.zeros(len(data) + 1, bool)
    mask[: len(data) - 1] = (data[:-1] == ord(" ")) & NON_SPACE_MASK[data[1:]]
    mask[offsets - 1] = False
    return mask


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split concatenated texts before each flagged byte; return the pieces and per-text offsets."""
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return arrays.binary_slices(data, boundaries), boundaries.searchsorted(offsets)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries."""
    data, offsets = concat_bytes(texts)
    boundaries = _word_start_mask(data, offsets)
    boundaries[1:-1] |= LETTER_MASK[data[:-1]] & WORD_TERMINATOR_MASK[data[1:]]
    return split_at_boundaries(data, offsets, boundaries)


class WordCache:
    """A cache of per-word token ids from `encode_fn` that stops growing at `max_bytes`."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray], max_bytes: int):
        self._encode_new = encode_fn
        self._max_bytes = max_bytes
        self.words = pa.array([], pa.binary())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, pieces: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of pre-tokenized texts and the offset of each text."""
        dict_array = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self.word_ids, self._encode_new(new_words)])
        if word_ids.nbytes + self.words.nbytes + new_words.nbytes <= self._max_bytes:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, new_words]),
                word_ids,
            )
        id_lists = word_ids.take(cache_indices[dict_array.indices.to_numpy()])
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[text_offsets]


class CachedEncoder:
    """A `tokenizers` tokenizer wrapped with a size-limited word cache."""

    def __init__(self, tokenizer_json: str):
        # Disable parallelism because each Spark task runs on a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _supports_word_splitting(json.loads(tokenizer_json))
        self.memory = WordCache(self._encode_new, MAX_REMEMBERED_BYTES)

        ids = range(self.tokenizer.get_vocab_size())
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in ids])
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[token_id] = len(token.content.encode())
        decoded = self.tokenizer.decode_batch(
            [[i] for i in ids], skip_special_tokens=False
        )
        self.ends_line = np.array([token.endswith("\n") for token in decoded])
        self.ends_sentence = np.array(
            [token.endswith(SENTENCE_ENDS) for token in decoded]
        )
        self.continues = (
            np.array([t.isascii() and t[:1].isalnum() for t in decoded]) & self.by_words
        )

    def _ask(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for start in range(0, len(strings), STRINGS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                strings[start : start + STRINGS_PER_CALL], add_special_tokens=False
            )
        ]

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Words are concatenated where that cannot change the ids."""
        data, offsets = concat_bytes(words)
        is_boundary = ~_word_start_mask(data, offsets)[offsets]
        is_boundary[::WORDS_PER_STRING] = True
        content = data.tobytes()
        strings = [
            content[start:end].decode()
            for start, end in pairwise(offsets[is_boundary].tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._ask(strings)), np.uint32)
        token_offsets = arrays.offsets(self.widths[ids]).searchsorted(offsets)
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and the offset of each text, without adding special tokens."""
        texts = texts.fill_null("")
        if not self.by_words:
            id_lists = self._ask(texts.to_pylist())
            return np.fromiter(chain(*id_lists), np.uint32), arrays.offsets(
                list(map(len, id_lists))
            )
        return self.memory.encode(*_pretokenize(texts))

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions after a newline, or after a sentence terminator outside a word."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_end = self.ends_line[prev_ids] | (
            self.ends_sentence[prev_ids] & ~self.continues[next_ids]
        )
        return np.flatnonzero(is_end) + 1
