"""Encode batches of texts as token ids using a tokenizer definition from the ``tokenizers`` library."""

import json
import string
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskframe.llm.arrays import (
    to_binary_array,
    make_byte_class,
    flatten_bytes,
    in_byte_class,
    sizes_to_offsets,
    chunk_slices,
)

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WHITESPACE_PENULTIMATE_BYTES = make_byte_class(b"\x80\x81\x9a\xa0\xc2")
_PUNCTUATION = ".,;:!?\n"
_IS_MARK = make_byte_class(_PUNCTUATION.encode())
_IS_LETTER = make_byte_class(string.ascii_letters.encode())
_WORDS_PER_TEXT = 48
_TEXTS_PER_CALL = 64
# Encoding uses many times the memory of the input text, so each batch is processed in chunks.
_PORTION_BYTES = 1 << 20
_MAX_CACHE_BYTES = 32 << 20


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark boundaries that no byte-level token spans: a space after non-whitespace, or punctuation after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    may_be_whitespace = (data[1:-1] <= 0x20) | (data[1:-1] >= 0x80) & in_byte_class(
        data[:-2], _WHITESPACE_PENULTIMATE_BYTES
    )
    is_boundary[2:-1] = (data[2:] == 0x20) > may_be_whitespace
    is_boundary[1:-1] |= in_byte_class(data[:-1], _IS_LETTER) & in_byte_class(
        data[1:], _IS_MARK
    )
    return is_boundary


def _dictionary_encode_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of the texts delimited by ``offsets``, and the index of each text's first word."""
    chunk = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = _word_boundaries(chunk)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary_array(chunk, starts).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_safe = all(
        set(token["content"]) <= set(map(chr, range(0x21, 0x7F))) - set(_PUNCTUATION)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_safe
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (definition.get("normalizer") or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, bool, np.ndarray]:
    """Return the tokenizer, whether it supports per-word encoding, and the length of each token.

    The result is cached on the worker across tasks, because every tokenizer instance leaks several megabytes.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, _supports_per_word_encoding(json.loads(definition)), token_lengths


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer encodes each word independently. In that case, words and their ids are cached, up to about
    ``max_cache_bytes``, so that a frequent word is encoded only once.
    """

    def __init__(self, definition: str, max_cache_bytes: int = _MAX_CACHE_BYTES):
        self._tokenizer, self._by_word, self._token_bytes = _load_tokenizer(definition)
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
        self._room = max_cache_bytes

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode valid UTF-8 texts in chunks, yielding each chunk's row slice, token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        encode_chunk = self._encode_by_word if self._by_word else self._encode_between
        for rows in chunk_slices(np.diff(offsets), _PORTION_BYTES):
            yield rows, *encode_chunk(data, offsets[rows.start : rows.stop + 1])

    def _encode_by_word(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _dictionary_encode_words(data, offsets)
        ids_per_word = self._recall_or_encode(words.dictionary).take(words.indices)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[first_word_indices],
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses.

        Cached words are looked up in ``words``, rather than the reverse, to keep the hash table small.
        """
        match_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids, offsets = self._encode_words(new_words := words.take(miss_indices))
        new_entries = pa.table(
            {"word": new_words, "ids": pa.ListArray.from_arrays(offsets, ids)}
        )
        if self._room > 0 and new_entries.num_rows:
            self._known, self._room = (
                pa.concat_tables([self._known, new_entries]),
                self._room - new_entries.nbytes,
            )
        order = np.argsort(np.concatenate((hit_indices, miss_indices)))
        return pa.concat_arrays(cached_ids.chunks + new_entries["ids"].chunks).take(
            order
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words separated by a safe boundary as one text, then recover per-word offsets from the token lengths."""
        data, offsets = flatten_bytes(words)
        is_split_point = ~_word_boundaries(data)[offsets]
        is_split_point[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_between(data, offsets[is_split_point])
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_between(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets.tolist())
        )
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        encodings = chain.from_iterable(
            map(encode_batch, batched(texts, _TEXTS_PER_CALL))
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), sizes_to_offsets(
            np.array(list(map(len, ids)))
        )
