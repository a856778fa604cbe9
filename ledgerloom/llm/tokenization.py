"""Batch encoding of texts to token ids using a Hugging Face ``tokenizers`` definition."""

from collections.abc import Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.llm.arrays import sizes_to_offsets, get_utf8_buffers

_WORDS_PER_TEXT = 128
_TEXTS_PER_CALL = 32


class TextEncoder:
    """Batch encoder whose output matches tokenizing each full text without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = self._token_sizes() if self._works_word_by_word() else None

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token ids and per-text offsets for each batch of non-null texts."""
        if self._token_bytes is None:
            return map(self._encode_texts, batches)
        return self._encode_distinct_words(batches)

    def _works_word_by_word(self) -> bool:
        """Return whether tokens preserve all input bytes and never span space-separated words."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
            and None not in map(self._tokenizer.token_to_id, ByteLevel.alphabet())
        )

    def _token_sizes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_distinct_words(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokenize each distinct word once and reuse its ids, since most words are duplicates."""
        words, text_offsets = zip(*map(_cut_into_words, batches))
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        ids_by_word = self._spell(dict_encoded.dictionary)
        for start, offsets in zip(
            sizes_to_offsets(list(map(len, words))), text_offsets
        ):
            batch_ids = ids_by_word.take(dict_encoded.indices.slice(start, offsets[-1]))
            yield batch_ids.values.to_numpy(), batch_ids.offsets.to_numpy()[
                offsets
            ].astype(np.int64)

    def _spell(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Adjacent words are encoded as one text where the pre-tokenizer would split them again.
        """
        data, offsets = get_utf8_buffers(words)
        is_boundary = ~_word_ends(data)[offsets]
        is_boundary[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_texts(_strings(data, offsets[is_boundary]))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets), ids
        )


def _cut_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable words and return them with per-text offsets."""
    data, offsets = get_utf8_buffers(texts)
    is_boundary = _word_ends(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _strings(data, boundaries), boundaries.searchsorted(offsets)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space follows a known non-whitespace character."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:] = (data > 0x20) & (data < 0x7F)
    # UTF-8 lead bytes for U+00C0 to U+07FF: accented Latin letters, Greek, Cyrillic and others.
    is_end[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_end & np.append(data == 0x20, False)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
