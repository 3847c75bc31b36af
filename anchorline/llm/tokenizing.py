"""Encode documents as token IDs using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from anchorline.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    pack_binary_array,
    run_offsets,
    split_batches,
    get_text_buffers,
    unpack_binary_array,
)
from anchorline.llm.frames import broadcast_object
from anchorline.llm.units import range_hashes

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4_500_000
CACHE_BYTES = 64 << 20

# The leading-space marker of byte-level vocabularies, and the end-of-word suffix used by other vocabularies.
_WORD_START, _WORD_END = "Ġ", "</w>"
# Punctuation that ends a word. Excludes apostrophes, underscores and added-token brackets, which can be part of one.
_WORD_DELIMITERS = '.,;:!?"()*+-/=#$%&@'
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(_WORD_DELIMITERS.encode()))
_PROBE_TEXT = "It's a  test, isn't it?\nYes.\n\n ÀB  c  d 3.14,x é ́ΟΣ. 'll 漢字 ...\r\n\tend.\nA "


class EncodedBatch(NamedTuple):
    """A batch of tokenized documents. The token IDs of document ``i`` are ``ids[first[i]:first[i + 1]]``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    first: np.ndarray


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_batch_encoder(
    spark: SparkSession, vocabulary_path: str, eos_token_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return a function that tokenizes batches of ``doc_id`` and ``text``, appending ``eos_token_id`` to each document.

    The vocabulary is read on the driver and broadcast, so executors don't need access to the file.
    """
    encoder = broadcast_object(
        spark, WordEncoder(Path(vocabulary_path).read_text("utf-8"))
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in split_batches(batches, max_bytes=BATCH_BYTES):
            token_ids, offsets = encoder.value.encode(batch["text"])
            pa.default_memory_pool().release_unused()
            yield EncodedBatch(
                batch["doc_id"].to_numpy(),
                np.insert(token_ids, offsets[1:], eos_token_id),
                offsets + np.arange(len(offsets)),
            )

    return encode_batches


class WordEncoder:
    """Equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` that caches token IDs per word.

    Texts are split only at boundaries where a word-splitting tokenizer would split them anyway. Falls back to encoding
    whole texts for other tokenizers, or if splitting changes the encoding of a probe text or an added token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        self._starts_word = np.array(
            [token.startswith(_WORD_START) for token in tokens]
        )
        self._ends_word = np.array([token.endswith(_WORD_END) for token in tokens])
        self._line_feed = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._starts_word[self._line_feed] = True
        self._forget()
        self._by_word = _is_word_splitting_tokenizer(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(f"a  {token} b{token}." for token in added_tokens)
        probe += "".join(
            f" the{delimiter}end café{delimiter}{delimiter}"
            for delimiter in _WORD_DELIMITERS
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word &= self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offset of each text within them."""
        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-2] = _find_word_boundaries(data)
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_array(data, boundaries).dictionary_encode()
        token_ids, token_offsets = unpack_binary_array(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return token_ids, token_offsets[np.searchsorted(boundaries, offsets)]

    def _forget(self) -> None:
        """Reset the cache to contain only the empty word. ``_entries`` holds the word indices sorted by hash."""
        self._words = self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        data, offsets = get_text_buffers(words)
        hashes = range_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.empty(len(words), np.int64)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        entries = self._entries[positions]
        cache_misses = order[
            np.asarray(pc.not_equal(self._words.take(entries), words))[order]
        ]
        entries[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(cache_misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._hashes = np.insert(
            self._hashes, positions[cache_misses], hashes[cache_misses]
        )
        self._entries = np.insert(
            self._entries, positions[cache_misses], entries[cache_misses]
        )
        return self._ids.take(entries)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Letter-only words are safe to concatenate and encode together, which is twice as fast."""
        can_concat = (
            np.asarray(pc.match_substring_regex(words.cast(pa.string()), r"^ ?\pL+$"))
            & self._by_word
        )
        encoded = [
            *self._encode_apart(words.filter(~can_concat)),
            *self._encode_running(words.filter(can_concat)),
        ]
        return pa.concat_arrays([words[:0], *encoded]).take(
            np.argsort(np.argsort(can_concat, kind="stable"))
        )

    def _encode_apart(self, words: pa.Array) -> Iterator[pa.Array]:
        for chunk in _chunk_words(words):
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            yield pack_binary_array(np.array(encoding.ids, ID_TYPE), offsets)

    def _encode_running(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words as concatenated text, then split the tokens on the vocabulary's word start or end markers.

        Words without a leading space are prefixed with a newline, whose token is removed afterwards. Falls back to
        encoding words separately if the markers don't give the expected number of words.
        """
        for chunk in _chunk_words(words):
            text = "".join([word if word[0] == " " else "\n" + word for word in chunk])
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            token_ids = np.array(encoding.ids, ID_TYPE)
            offsets = run_offsets(
                lengths_to_offsets(
                    self._ends_word[token_ids[:-1]] | self._starts_word[token_ids[1:]]
                )
            )
            if len(offsets) == len(chunk) + 1:
                is_word_token = ~np.isin(token_ids, self._line_feed)
                yield pack_binary_array(
                    token_ids[is_word_token], lengths_to_offsets(is_word_token)[offsets]
                )
            else:
                yield from self._encode_apart(pa.array(chunk))


def _is_word_splitting_tokenizer(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        pre_tokenizer is not None
        and len(pre_tokenizer.pre_tokenize_str("one two, three.")) == 5
    )


def _chunk_words(words: pa.Array) -> Iterator[list[str]]:
    strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    return (
        strings[chunk_slice]
        for chunk_slice in bounded_slices(get_text_buffers(words)[1], 1 << 12)
    )


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes known not to start whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3."""
    return (
        ((data > 0x20) & (data < 0x7F))
        | ((data > 0xC2) & (data < 0xE1))
        | (data > 0xE3)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in ``data[2:-1]`` that start a word."""
    non_whitespace = _is_non_whitespace(data)
    previous, current = data[1:-2], data[2:-1]
    is_boundary = ((current == ord(" ")) & non_whitespace[3:]) | (
        (previous == ord("\n")) & non_whitespace[:-3] & non_whitespace[2:-1]
    )
    candidates = np.flatnonzero((current > ord(" ")) & (current < ord("A")))
    is_boundary[candidates] |= _IS_WORD_DELIMITER[current[candidates]] & _is_letter_end(
        data[candidates], previous[candidates]
    )
    return is_boundary


def _is_letter_end(lead_byte: np.ndarray, last_byte: np.ndarray) -> np.ndarray:
    """Return a mask of byte pairs that end an ASCII or Latin-1 letter. With lead byte C3, all but × and ÷ do."""
    return ((last_byte | 0x20) - np.uint8(ord("a")) < 26) | (
        (lead_byte == 0xC3) & ((last_byte | 0x20) != 0xB7)
    )
