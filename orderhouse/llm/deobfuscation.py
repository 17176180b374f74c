"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each run of identical characters has a few *hypotheses*,
each with a channel cost, and together they form a lattice. Viterbi decoding finds the path that
minimizes the channel cost plus the character language model cost.
"""

import re
import string
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderhouse.llm.arrays import sizes_to_offsets, concatenated_ranges, run_offsets
from orderhouse.llm.characters import (
    NUM_CONTEXTS,
    GAP,
    NGRAM_ORDER,
    NUM_SYMBOLS,
    encode_char_ngrams,
    encode_characters,
)
from orderhouse.llm.words import TokenisedTexts, split_words

# The letters that each digit or symbol can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}

# Channel costs in nats: the log-likelihood gain required to justify each edit.
_SUBSTITUTION_COST = 2.5
_REPETITION_COST = 1.0
_DOUBLING_COST = 4.0
_SEPARATOR_COST = 1.0
# Most spaces next to longer tokens are real word boundaries, so deleting one costs far more.
_SPLIT_COST = 6.0
# A word is considered unlikely if the surprisal of any of its characters exceeds this.
_SURPRISAL_THRESHOLD = 8.0
_MIN_SPACED_LETTERS = 3

_OBFUSCATED_PATTERN = "|".join(
    [
        r"\pL[^\pL\pM]+\pL",
        rf"[{re.escape(''.join(HOMOGLYPHS))}]\pL",
        rf"\pL[{re.escape(''.join(HOMOGLYPHS).replace('!', ''))}]",
        *(letter * 3 for letter in string.ascii_lowercase),
    ]
)
_DOUBLE_LETTER_PATTERN = "|".join(letter * 2 for letter in string.ascii_lowercase)
_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS))
_REPEATED_CHAR_PATTERN = "|".join(
    f"{re.escape(char)}+" for char in [*string.ascii_lowercase, *HOMOGLYPHS]
)
_SINGLE_CHAR_PATTERN = rf"^[(\"']*(?:.|{_REPEATED_CHAR_PATTERN})[.,;:!?)\"']*$"
# Lattice placeholder for a space that is not inside a run of single-character tokens.
_SPLIT_MARKER = "\t"

# (text, symbol ids, channel cost)
Hypothesis = tuple[str, list[int], float]


class LatticeDecoder:
    """Viterbi decoder for character lattices, scored with the ``costs`` of a character model."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._readings: dict[str, list[Hypothesis]] = {}

    def decode(self, observed: str) -> str:
        """Decode lowercase text into its most likely words, separated by single spaces."""
        return " ".join("".join(self._best_path(observed)).split())

    def word_bounds(self, fragments: Sequence[str]) -> list[int]:
        """Return the indices of the fragments that start a word, followed by the fragment count."""
        observed = _SPLIT_MARKER.join(fragments)
        alignment = zip(groupby(observed), self._best_path(observed))
        separators = [text for (char, _), text in alignment if char == _SPLIT_MARKER]
        return [
            0,
            *(i for i, separator in enumerate(separators, 1) if separator),
            len(fragments),
        ]

    def _best_path(self, observed: str) -> list[str]:
        # Lowest-cost path into each context: its cost and a linked list of outputs, last first.
        paths = {GAP: (0.0, None)}
        for _, chars in groupby(f"{observed}\n"):
            hypotheses = self._readings_of("".join(chars))
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for text, symbols, channel_cost in hypotheses:
                    next_context, total_cost = self._follow(
                        context, symbols, cost + channel_cost
                    )
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (total_cost, (text, backpointer))
            paths = next_paths

        _, backpointer = paths[GAP]
        texts = []
        while backpointer:
            text, backpointer = backpointer
            texts.append(text)
        return texts[::-1]

    def _follow(
        self, context: int, symbols: list[int], cost: float
    ) -> tuple[int, float]:
        for symbol in symbols:
            ngram_id = context * NUM_SYMBOLS + symbol
            if ngram_id:
                cost += self._costs[ngram_id]
            context = GAP if symbol == GAP else ngram_id % NUM_CONTEXTS
        return context, cost

    def _readings_of(self, run: str) -> list[Hypothesis]:
        if run not in self._readings:
            hypotheses = [
                (text, encode_characters(text).tolist(), cost)
                for text, cost in _channel_candidates(run)
            ]
            self._readings[run] = hypotheses
        return self._readings[run]


def deobfuscate(
    texts: pa.Array, costs: np.ndarray, keep_pieces: bool = False
) -> pa.Array:
    """Lowercase non-null texts, restore obfuscated words, and join the words with single spaces.

    Lattices are built for words that look obfuscated, for runs of single-character tokens, and
    across spaces that the character model finds unlikely. All other words are left unchanged.
    Each distinct word is decoded once.

    Args:
        keep_pieces: Emit a merged word's fragments after it, since text like "c loser" is ambiguous.
    """
    decoder = LatticeDecoder(costs)
    decode = cache(decoder.decode)
    words = split_words(pc.utf8_lower(texts))
    restored = words.vocabulary.to_pylist()
    for code in np.flatnonzero(_flag_obfuscated_words(words.vocabulary, costs)):
        restored[code] = decode(restored[code])

    words, runs = _merge_word_runs(words, *_find_spaced_runs(words), " ")
    restored += map(decode, runs)
    split_mask = _flag_candidate_splits(
        words, pa.array(restored, pa.large_string()), costs
    )
    starts, sizes = _find_split_words(words, split_mask, decoder, costs)
    run_fragments = [
        [restored[code] for code in words.codes[start : start + n]]
        for start, n in zip(starts, sizes)
    ]
    words, runs = _merge_word_runs(words, starts, sizes, _SPLIT_MARKER)
    merged_words = pa.array(
        [run.replace(_SPLIT_MARKER, "") for run in runs], pa.large_string()
    )
    obfuscated_mask = _flag_obfuscated_words(merged_words, costs)
    for run, merged_word, is_obfuscated, fragments in zip(
        runs, merged_words.to_pylist(), obfuscated_mask, run_fragments
    ):
        word = decode(run) if is_obfuscated else merged_word
        restored.append(" ".join([word, *fragments]) if keep_pieces else word)

    vocabulary = pa.array(restored, pa.large_string())
    word_lists = pa.LargeListArray.from_arrays(
        words.bounds, vocabulary.take(words.codes)
    )
    return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))


def _merge_word_runs(
    words: TokenisedTexts, starts: np.ndarray, sizes: np.ndarray, separator: str
) -> tuple[TokenisedTexts, list[str]]:
    """Merge each word run into a new vocabulary entry. Return the updated texts and new entries."""
    fragments = words.vocabulary.take(
        words.codes[concatenated_ranges(starts, sizes)]
    ).to_pylist()
    runs = [
        separator.join(fragments[start:end])
        for start, end in pairwise(sizes_to_offsets(sizes))
    ]
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array(runs, pa.large_string())])
    codes = words.codes.copy()
    codes[starts] = len(words.vocabulary) + np.arange(len(runs))
    dropped_indices = concatenated_ranges(starts + 1, sizes - 1)
    offsets = words.bounds - np.searchsorted(dropped_indices, words.bounds)
    return TokenisedTexts(vocabulary, np.delete(codes, dropped_indices), offsets), runs


def _channel_candidates(run: str) -> Iterator[tuple[str, float]]:
    """Yield (candidate, cost) pairs for a run of identical characters. A newline ends the text."""
    char = run[0]
    if char.isalnum():
        yield run, 0.0
    else:
        yield " ", 0.0
        if char != "\n":
            yield "", _SPLIT_COST if char == _SPLIT_MARKER else _SEPARATOR_COST

    letters = char if char.isalpha() else HOMOGLYPHS.get(char, "")
    for letter in letters:
        for length in range(1, min(len(run), 2) + 1):
            cost = 0.0 if letter == char else _SUBSTITUTION_COST
            if length < len(run):
                cost += _DOUBLING_COST if len(run) == 2 else _REPETITION_COST
            if letter * length != run:
                yield letter * length, cost


def _flag_obfuscated_words(vocabulary: pa.Array, costs: np.ndarray) -> np.ndarray:
    """Flag words that mix letters with other characters or contain unusual letter repetition."""
    is_obfuscated = _matches_regex(vocabulary, _OBFUSCATED_PATTERN)
    double_letter_indices = np.flatnonzero(
        _matches_regex(vocabulary, _DOUBLE_LETTER_PATTERN) & ~is_obfuscated
    )
    letters = pc.replace_substring_regex(
        vocabulary.take(double_letter_indices), r"\PL", ""
    )
    ngram_costs = costs[encode_char_ngrams(letters.to_numpy(zero_copy_only=False))]
    ngram_offsets = sizes_to_offsets(pc.utf8_length(letters).to_numpy() + 1)[:-1]
    is_obfuscated[double_letter_indices] = (
        np.maximum.reduceat(ngram_costs, ngram_offsets) > _SURPRISAL_THRESHOLD
    )
    return is_obfuscated


def _find_spaced_runs(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of each text's runs of spaced-out, possibly repeated characters."""
    is_single_char = _matches_regex(words.vocabulary, _SINGLE_CHAR_PATTERN)[words.codes]
    offsets = run_offsets(np.where(is_single_char, words.text_numbers(), -1))
    starts, sizes = offsets[:-1], np.diff(offsets)
    is_spaced = is_single_char[starts] & (sizes >= _MIN_SPACED_LETTERS)
    return starts[is_spaced], sizes[is_spaced]


def _flag_candidate_splits(
    words: TokenisedTexts, restored: pa.Array, costs: np.ndarray
) -> np.ndarray:
    """Flag words that may merge with the next: either is unlikely, or merging is more likely."""
    letters = pc.replace_substring_regex(restored, r"\PL", "")
    lengths = pc.utf8_length(letters).to_numpy()
    has_letters = lengths > 0
    # Pad so that lookups of the leading n-grams stay in bounds for the last words.
    ngram_ids = np.pad(
        encode_char_ngrams(letters.to_numpy(zero_copy_only=False)), (0, NGRAM_ORDER)
    )
    offsets = sizes_to_offsets(lengths + has_letters)
    is_unlikely = has_letters & (
        np.maximum.reduceat(costs[ngram_ids], offsets[:-1]) > _SURPRISAL_THRESHOLD
    )

    # Merging drops the left word's trailing boundary and changes the right word's leading n-grams.
    left, right = words.codes[:-1], words.codes[1:]
    final_ngrams = ngram_ids[offsets[1:] - 1][left]
    gain = costs[final_ngrams]
    for i in range(NGRAM_ORDER - 1):
        split_ngrams = np.where(i <= lengths, ngram_ids[offsets[:-1] + i], 0)[right]
        merged_ngrams = (
            final_ngrams % NUM_SYMBOLS ** (NGRAM_ORDER - i) * NUM_SYMBOLS**i
            + split_ngrams
        )
        gain += (costs[split_ngrams] - costs[merged_ngrams]) * (split_ngrams > 0)
    is_merge_likely = (gain > _SPLIT_COST) & has_letters[left] & has_letters[right]

    split_mask = np.zeros(len(words.codes), dtype=bool)
    split_mask[:-1] = is_merge_likely | is_unlikely[left] | is_unlikely[right]
    split_mask[words.bounds[words.bounds > 0] - 1] = False
    indices = np.flatnonzero(split_mask)
    split_mask[indices] = _matches_regex(
        words.vocabulary.take(left[indices]), rf"[\pL\pM{_HOMOGLYPH_CHARS}]$"
    )
    split_mask[indices] &= _matches_regex(
        words.vocabulary.take(right[indices]), rf"^[\pL{_HOMOGLYPH_CHARS}]"
    )
    return split_mask


def _find_split_words(
    words: TokenisedTexts,
    split_mask: np.ndarray,
    decoder: LatticeDecoder,
    costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the fragment runs that decode to a likely word.

    Fragments that are still unlikely when merged stay separate, so that a valid word is not lost
    by merging it with noise.
    """

    @cache
    def find_merges(fragments: tuple[str, ...]) -> list[tuple[int, int]]:
        return [
            (start, end - start)
            for start, end in pairwise(decoder.word_bounds(fragments))
            if end - start > 1
            and is_likely(decoder.decode(_SPLIT_MARKER.join(fragments[start:end])))
        ]

    def is_likely(text: str) -> bool:
        return (costs[encode_char_ngrams(text.split())] <= _SURPRISAL_THRESHOLD).all()

    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    candidate_spans = np.flatnonzero(np.diff(split_mask, prepend=False)).reshape(-1, 2)
    merges = [
        (first + start, size)
        for first, last in candidate_spans
        for start, size in find_merges(tuple(vocabulary[words.codes[first : last + 1]]))
    ]
    starts, sizes = np.array(merges, dtype=np.int64).reshape(-1, 2).T
    return starts, sizes


def _matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
