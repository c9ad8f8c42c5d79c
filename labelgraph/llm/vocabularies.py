"""A common interface over tokenizer libraries: encode texts to ids and map each id to its bytes."""

from __future__ import annotations

import json
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from labelgraph.llm import arrays
from labelgraph.llm.tokenizing import (
    CachedEncoder,
    WordCache,
    split_at_boundaries,
    concat_bytes,
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The symbol that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"
# Serialized `normalizer_spec { add_dummy_prefix: false }`. Protobuf keeps a field's last value.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# UTF-8 continuation bytes.
CONTINUING_BYTES = slice(0x80, 0xC0)
MAX_REMEMBERED_BYTES = 24 << 20
WORDS_PER_CALL = 8192


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


class ByteLevelVocabulary:
    """A byte-level tokenizer in the JSON format of the `tokenizers` library."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        if (config.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(
                "only the tokens of a byte-level tokenizer spell out their text"
            )
        self._encoder = CachedEncoder(json.dumps(config | {"added_tokens": []}))
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)), start=256)
        )
        tokenizer = self._encoder.tokenizer
        tokens = (
            tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            [token.translate(byte_decoder).encode("latin-1") for token in tokens]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoded with a leading space."""
        ids, offsets = self._encoder.encode(prepend_space(texts))
        return arrays.lists(ids.view(np.int32), offsets)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_splittable_byte_pairs(token_bytes: pa.Array) -> np.ndarray:
    """Flag the byte pairs that can form a character boundary and that no token spans."""
    data, offsets = concat_bytes(token_bytes)
    splittable = np.ones((256, 256), bool)
    splittable[:, CONTINUING_BYTES] = False
    splittable.put(np.delete(_byte_pairs(data), offsets[1:-1] - 1), False)
    return splittable.ravel()


def _keeps_texts(model: SentencePieceProcessor) -> bool:
    """Check whether the model's normalizer only escapes spaces and adds a leading one."""
    probe = "  ".join(
        ["", *map(chr, chain(range(1, 0xD800), range(0xE000, 0x10000))), ""]
    )
    return model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)


class PieceVocabulary:
    """A SentencePiece model, which adds the leading space itself.

    SentencePiece has no pre-tokenizer and would segment each text as a whole. However, no token
    can span a byte pair that appears in none of the vocabulary's pieces, so texts are split at
    those pairs and each distinct part is encoded once. Texts are not split if the model's
    normalizer modifies them.
    """

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.spellings = pa.array(
            map(self._spelling, range(len(self._model))), pa.binary()
        )
        self.by_words = _keeps_texts(self._model)
        if self.by_words:
            self._model = SentencePieceProcessor(model_proto=content + NO_LEADING_SPACE)
        self._apart = _find_splittable_byte_pairs(self.spellings)
        self._memory = WordCache(self._ask, MAX_REMEMBERED_BYTES)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def _ask(self, strings: pa.Array) -> pa.ListArray:
        batches = batched(strings.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        ids = (self._model.encode(list(batch), num_threads=1) for batch in batches)
        return pa.chunked_array(ids, pa.list_(pa.uint32())).combine_chunks()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoded with a leading space."""
        if not self.by_words:
            return self._ask(texts).cast(pa.list_(pa.int32()))
        data, byte_offsets = concat_bytes(
            pc.replace_substring(prepend_space(texts), SPACE_MARK, " ")
        )
        boundaries = np.pad(self._apart[_byte_pairs(data)], 1)
        ids, token_offsets = self._memory.encode(
            *split_at_boundaries(data, byte_offsets, boundaries)
        )
        return arrays.lists(ids.view(np.int32), token_offsets)


Vocabulary = ByteLevelVocabulary | PieceVocabulary


def load_vocabulary(file_name: str, content: bytes) -> Vocabulary:
    """Load a `.json` tokenizer or a SentencePiece model, with special tokens disabled."""
    return (
        ByteLevelVocabulary(content)
        if file_name.endswith(".json")
        else PieceVocabulary(content)
    )
