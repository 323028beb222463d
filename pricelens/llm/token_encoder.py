"""Encode batches of text as token IDs using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricelens.llm.batches import (
    to_list_array,
    lengths_to_bounds,
    pack_binary,
    unpack_binary,
)

# Maps an array of texts to their flattened token IDs and per-text bounds.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Per-task memory limit for the word cache. Evicted words are re-encoded when needed.
MEMORY_BYTES = 96 << 20

_WORDS_PER_CALL = 256
# Separates words that are encoded in a single tokenizer call.
_WORD_SEPARATOR = " \x01 "
_PROBE_TEXT = " It's  one\tword,\n\nand\x0b2 more . "
_PUNCTUATION = ".,"


@dataclass(frozen=True)
class TokenEncoder:
    """A serialized tokenizer that is shipped to executors, and its end-of-text token ID.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each task then
    encodes each distinct word once, which produces the same IDs several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> TokenEncoder:
        encoder = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word:
            encode = partial(_ids, encoder._tokenizer())
            if encode(_PROBE_TEXT) != list(
                chain.from_iterable(map(encode, _PROBE_TEXT.split()))
            ):
                raise ValueError(
                    f"{path} can't be used word by word: white space matters to it"
                )
        return encoder

    def start(self) -> EncodeFn:
        """Build the encode function for a task. The only special token it adds is ``end_id``."""
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer()
        cache = _WordCache(tokenizer)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if self.by_word:
                ids, bounds = cache.encode(texts)
            else:
                ids, bounds = _encode_texts(tokenizer, texts.to_pylist())
            return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(
                len(bounds)
            )

        return encode

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordCache:
    """A per-task cache of words and their token IDs, in insertion order."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._divider = _ids(tokenizer, _WORD_SEPARATOR)
        self._parts_at_marks = _parts_at_marks(tokenizer)
        self._is_word_end = _build_word_end_mask(tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.int32)
        self._lengths = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(
            _add_space_before_punctuation(texts) if self._parts_at_marks else texts
        )
        words = split.values.dictionary_encode()
        cache_indices = self._learn(words.dictionary.cast(pa.large_string()))
        encoded = (
            to_list_array(self._ids, lengths_to_bounds(self._lengths))
            .take(cache_indices)
            .take(words.indices)
        )
        self._forget_latest()
        return encoded.values.to_numpy(), encoded.offsets.take(
            split.offsets
        ).to_numpy().astype(np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are missing."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        alpha, non_alpha, encoded = misses[is_alpha], misses[~is_alpha], []
        for indices, encode in (
            (alpha, self._encode_plain_words),
            (non_alpha, self._encode_words),
        ):
            new_words = words.take(indices).to_numpy(zero_copy_only=False).tolist()
            starts = range(0, len(new_words), _WORDS_PER_CALL)
            encoded += [
                encode(new_words[start : start + _WORDS_PER_CALL]) for start in starts
            ]

        misses = np.concatenate([alpha, non_alpha])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        self._lengths = np.concatenate(
            [self._lengths, *(np.diff(bounds) for _, bounds in encoded)]
        )
        return cache_indices

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words, omitting separators if each has exactly one end-of-word token."""
        if self._is_word_end is not None:
            ids = np.array(_ids(self._tokenizer, " ".join(words)), np.int32)
            ends = np.flatnonzero(self._is_word_end[ids]) + 1
            if len(ends) == len(words):
                return ids, np.concatenate([[0], ends])
        return self._encode_words(words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode in one call if separators are unambiguous, at half the cost of per-word calls."""
        if len(self._divider) == 1:
            ids = np.array(
                _ids(self._tokenizer, _WORD_SEPARATOR.join(["", *words, ""])), np.int32
            )
            separators = np.flatnonzero(ids == self._divider[0])
            if len(separators) == len(words) + 1:
                return np.delete(ids, separators), separators - np.arange(
                    len(separators)
                )
        return _encode_texts(self._tokenizer, words)

    def _forget_latest(self) -> None:
        """Evict the newer half until the cache fits, since frequent words tend to appear early."""
        while (
            self._words.nbytes + self._ids.nbytes + self._lengths.nbytes > MEMORY_BYTES
        ):
            self._words = self._words[: len(self._words) // 2]
            self._lengths = self._lengths[: len(self._words)]
            self._ids = self._ids[: self._lengths.sum()]


def _parts_at_marks(tokenizer: Tokenizer) -> bool:
    """Check if the tokenizer ignores a space between a lowercase letter and ``_PUNCTUATION``."""
    added_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or set(added_text) & set(_PUNCTUATION):
        return False

    def tokenize_probe(space: str) -> tuple[list, list]:
        suffixes = [
            punct + rest
            for punct in _PUNCTUATION
            for rest in ("", "a", "1", "'s", punct)
        ]
        text = " ".join(
            f"w{letter}{space}{suffix}"
            for letter in ascii_lowercase
            for suffix in suffixes
        )
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [pre_token for pre_token, _ in pre_tokens], _ids(tokenizer, text)

    return tokenize_probe("") == tokenize_probe(" ")


def _add_space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a following ``_PUNCTUATION`` character.

    This avoids re-encoding a word for each punctuation mark that follows it.
    """
    data, bounds = unpack_binary(texts)
    preceding = np.flatnonzero(
        np.any([data[1:] == ord(punct) for punct in _PUNCTUATION], axis=0)
    )
    offsets = (
        preceding[(data[preceding] >= ord("a")) & (data[preceding] <= ord("z"))] + 1
    )
    spaced = pack_binary(
        np.insert(data, offsets, ord(" ")), bounds + np.searchsorted(offsets, bounds)
    )
    return spaced.view(pa.string())


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of end-of-word token IDs, or None if any byte lacks an end-of-word token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    if not suffix or any(
        byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
    ):
        return None
    is_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_end


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.array(_ids(tokenizer, text), np.int32) for text in texts]
    return np.concatenate(ids), lengths_to_bounds(np.array(list(map(len, ids))))
