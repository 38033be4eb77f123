"""Batch tokenization that encodes each distinct word only once per batch."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 256


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, with no truncation or padding.

    The byte-level pre-tokenizer regex always splits between a visible character and a space, so the two
    sides can be tokenized independently. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the word cache: it outlives the model, so a reused Python worker would leak megabytes per task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        self._token_bytes = _token_bytes(tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each text. ``texts`` must be a binary array of valid UTF-8 with no nulls."""
        lengths = pc.binary_length(texts).to_numpy()
        if self._token_bytes is None or not lengths.any():
            yield from self._encode_each(texts)
            return
        words, word_offsets = _split_words(
            b"".join(texts.to_pylist()), np.append(0, np.cumsum(lengths))
        )
        token_ids = self._encode_words(words.dictionary)
        for start, end in pairwise(word_offsets.tolist()):
            yield token_ids.take(words.indices[start:end]).values.to_numpy()

    def _encode_each(self, strings: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings.slice(start, _STRINGS_PER_CALL).cast(pa.string()).to_pylist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, np.uint32)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, concatenating words where safe and splitting the output by byte length."""
        offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        is_boundary = ~_safe_split_mask(data)[offsets]
        is_boundary[::_WORDS_PER_STRING] = True
        token_ids = np.concatenate(
            list(
                self._encode_each(
                    _to_binary_array(data, offsets[is_boundary].astype(np.int32))
                )
            )
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(
                np.cumsum(self._token_bytes[token_ids]), offsets, side="right"
            ),
            token_ids,
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            getattr(tokenizer.model, name, None) for name in unsupported_options
        )
        and all(
            character in vocabulary for character in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or " " in token.content
            or not token.content.isascii()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_plain_byte_level:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _split_words(
    joined_texts: bytes, text_offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at text boundaries and safe split points. Return the dictionary-encoded words and per-text word offsets."""
    data = np.frombuffer(joined_texts, np.uint8)
    split_mask = _safe_split_mask(data)
    split_mask[text_offsets] = True
    offsets = np.flatnonzero(split_mask).astype(np.int32)
    return _to_binary_array(data, offsets).dictionary_encode(), np.searchsorted(
        offsets, text_offsets.astype(np.int32)
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0..len(data) marking spaces after visible ASCII or a character in U+00C0..U+07FF."""
    split_mask = np.zeros(len(data) + 1, bool)
    interior = split_mask[2:-1]
    np.less(data[1:-1] - np.uint8(ord("!")), ord("~") - ord("!") + 1, out=interior)
    interior |= data[:-2] >= 0xC3
    interior &= data[2:] == ord(" ")
    return split_mask


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
