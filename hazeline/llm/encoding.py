"""Encode batches of texts into ragged arrays of token ids using the ``tokenizers`` library."""

from functools import partial
from itertools import chain, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from hazeline.llm.arrays import lengths_to_offsets, changes, concat_ranges, to_binary
from hazeline.llm.words import SPLIT_PRESERVING_CASE, split_words

_SLOT_BITS = 22
_MOST_KEPT_IDS = 16_000_000
_WORDS_PER_CALL = 200
_PUNCTUATION = ".,;:!?"


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its saved configuration."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        list(map(len, ids))
    )


def _simplify_for_lowercase(tokenizer: Tokenizer) -> Tokenizer:
    """Return a model-only tokenizer if the other steps, which dominate runtime, leave ``[a-z]+`` words unchanged."""
    probe = "".join(chain.from_iterable(product(ascii_lowercase, repeat=2)))
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer
    text = (
        normalizer.normalize_str(f"{probe} {probe}")
        if normalizer
        else f"{probe} {probe}"
    )
    preserves_words = splitter is not None and [
        part for part, _ in splitter.pre_tokenize_str(text)
    ] == [probe, probe]
    if not preserves_words or any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return tokenizer
    simplified = Tokenizer(tokenizer.model)
    simplified.pre_tokenizer = WhitespaceSplit()
    return simplified


class WordEncoder:
    """Caching equivalent of :func:`encode_texts` for tokenizers that drop whitespace and never merge across it.

    Such a tokenizer only needs to encode each word once. Token ids are stored in a fixed-size, direct-mapped cache of
    about 100 MB: a word's hash selects its slot, and a collision evicts the previous entry. When the id buffer is
    full, words without a cache hit are evicted.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._bare = _simplify_for_lowercase(tokenizer)
        self._ignores_case = (
            tokenizer.normalizer is not None
            and tokenizer.normalizer.normalize_str("A") == "a"
        )
        vocab = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        # Store each slot's hash and span contiguously, so that one memory access fetches both.
        self._slots = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self._hashes, self._spans = self._slots[:, 0], self._slots.view(np.int32)[:, 2:]
        self._met_again = np.zeros(1 << _SLOT_BITS, bool)
        self._ids = np.zeros(0, np.min_scalar_type(len(self._ends_word)))
        self._used = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _MOST_KEPT_IDS:
            self._make_room()
        ids, offsets = self._look_up(texts)
        return ids.astype(np.uint32), offsets

    def _make_room(self) -> None:
        """Evict words with no cache hit since the last eviction, and compact the id buffer to at most half capacity."""
        retained = np.flatnonzero(self._met_again)
        retained = retained[np.cumsum(self._spans[retained, 1]) <= _MOST_KEPT_IDS // 2]
        hashes, (starts, sizes) = self._hashes[retained], self._spans[retained].T
        offsets = lengths_to_offsets(sizes)
        span_batches = np.array_split(np.stack([starts, sizes]), 64, axis=1)
        self._ids[: offsets[-1]] = np.concatenate(
            [self._ids[concat_ranges(*batch)] for batch in span_batches]
        )
        self._hashes[:], self._met_again[:], self._used = 0, False, int(offsets[-1])
        self._hashes[retained], self._spans[retained, 0] = hashes, offsets[:-1]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, SPLIT_PRESERVING_CASE)
        slots = (words.hashes >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        self._met_again[slots] = True
        spans = entries.view(np.int32)[:, 2:]
        misses = np.flatnonzero(entries[:, 0] != words.hashes)
        if len(misses):
            hashes, first_indices, inverse = np.unique(
                words.hashes[misses], return_index=True, return_inverse=True
            )
            starts = words.starts[misses[first_indices]]
            sizes = (words.ends - words.starts)[misses[first_indices]]
            new_spans = self._add(
                to_binary(
                    words.folded[concat_ranges(starts, sizes)],
                    lengths_to_offsets(sizes),
                ).cast(pa.string())
            )
            spans[misses] = new_spans[inverse]
            last_in_slot = np.roll(changes(slots := slots[misses[first_indices]]), -1)
            self._hashes[slots[last_in_slot]] = hashes[last_in_slot]
            self._spans[slots[last_in_slot]] = new_spans[last_in_slot]
            self._met_again[slots] = False
        return (
            self._ids.take(concat_ranges(spans[:, 0], spans[:, 1])),
            lengths_to_offsets(spans[:, 1])[words.bounds],
        )

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode words, append their ids to the buffer, and return each word's ``(start, length)`` span.

        Many words differ from a cached word only by case or trailing punctuation, so they reuse its cache entry.
        """
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        last_chars = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
        is_separable = np.array(
            [self._stands_apart(letter) for letter in last_chars.dictionary.to_pylist()]
        )
        has_stem = (
            pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False)
            & is_separable[last_chars.indices]
        )
        fold_case = pc.ascii_lower if self._ignores_case else lambda x: x
        is_stem = has_stem & pc.equal(fold_case(stems), words).to_numpy(
            zero_copy_only=False
        )

        def encode_via_stems(variants: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return self._look_up(
                pc.replace_substring_regex(
                    fold_case(variants), f"[{_PUNCTUATION}]+", r" \0"
                )
            )

        spans = np.zeros((len(words), 2), np.int32)
        is_ascii_lower = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_stem & is_ascii_lower, partial(self._in_runs, self._bare)),
            (is_stem & ~is_ascii_lower, partial(self._in_runs, self._tokenizer)),
            (has_stem & ~is_stem, encode_via_stems),
            (~has_stem, partial(encode_texts, self._tokenizer)),
        ):
            if not mask.any():
                continue
            ids, offsets = encode(words.filter(mask))
            if self._used + len(ids) > len(self._ids):
                self._ids.resize(
                    self._used + len(ids) + _MOST_KEPT_IDS // 8, refcheck=False
                )
            self._ids[self._used : self._used + len(ids)] = ids
            spans[mask] = np.column_stack([self._used + offsets[:-1], np.diff(offsets)])
            self._used += len(ids)
        return spans

    def _stands_apart(self, letter: str) -> bool:
        """Check if the tokenizer splits punctuation from ``letter``; some letters end in an accent once normalized."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(f"{letter}.") if normalizer else f"{letter}."
        return splitter is not None and splitter.pre_tokenize_str(text)[-1][0] == "."

    def _in_runs(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in space-joined batches for speed, or individually if tokens don't mark word ends."""
        batch_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_CALL), len(words)
        ).astype(np.int32)
        ids, _ = encode_texts(
            tokenizer,
            pc.binary_join(pa.ListArray.from_arrays(batch_offsets, words), " "),
        )
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (
            (ids, offsets)
            if len(offsets) == len(words) + 1
            else encode_texts(tokenizer, words)
        )
