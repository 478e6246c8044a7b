"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a language is the sum of its character n-gram, affix and lexicon feature
weights. Learned transition scores model dependencies between adjacent words, and forward-backward combines
both into per-word language probabilities (Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from palimpsest.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from palimpsest.llm.text import NON_PUNCTUATION_TABLE, Texts, Words

_SLOT_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3

_WORDS_PER_SWITCH = 16
_SWITCHES_PER_CHAIN = 8
_EPOCHS = 30
_LEARNING_RATE = 0.15
_REGULARIZATION = 1e-4

_LANE_WORDS = 128

# One feature template: the flattened slot indices of all words, and the number of slots per word.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: weights per feature slot and language, transition scores, and lexicon membership by language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pa.Array
    listed: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Return posterior probabilities with shape (languages, words). Each text is an independent chain."""
        vocab, word_ids = _spellings(words)
        scores = self.scores(self.features(vocab))
        return forward_backward(
            scores[:, word_ids], self.transitions, changes(segment_ids(words.counts))
        )[0]

    def features(self, vocab: list[str]) -> Iterator[Features]:
        """Yield the n-gram, affix and lexicon features of the lowercase words in ``vocab``."""
        padded = f" {' '.join(vocab)} ".ljust(
            sum(map(len, vocab)) + len(vocab) + _MAX_AFFIX_LENGTH
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        spaces = np.flatnonzero(code_points == ord(" "))[: len(vocab) + 1]
        lengths = np.diff(spaces) - 1
        ones = np.ones(len(vocab), int)
        ngrams = np.tile(code_points, (_MAX_AFFIX_LENGTH, 1))
        for shift in range(1, _MAX_AFFIX_LENGTH):
            ngrams[shift, :-shift] = (
                ngrams[shift - 1, :-shift] * GOLDEN_RATIO_64 + code_points[shift:]
            )

        for n in range(1, _MAX_NGRAM_LENGTH + 1):
            yield _hash_to_slots(
                ngrams[n - 1][concat_ranges(spaces[:-1], lengths + 3 - n)], n
            ), lengths + 3 - n
        for n in range(2, _MAX_AFFIX_LENGTH + 1):
            affix_lengths = np.minimum(lengths, n)
            yield _hash_to_slots(
                ngrams[affix_lengths - 1, spaces[:-1] + 1], 10 + n
            ), ones
            yield _hash_to_slots(
                ngrams[affix_lengths - 1, spaces[1:] - affix_lengths], 20 + n
            ), ones
        lexicon_rows = pc.fill_null(
            pc.index_in(pa.array(vocab), self.lexicon), len(self.lexicon)
        ).to_numpy()
        lexicon_slots = (
            (1 << _SLOT_BITS)
            + 2 * np.arange(len(self.languages))
            + self.listed[lexicon_rows]
        )
        yield lexicon_slots.ravel(), ones * len(self.languages)

    def scores(self, features: Iterable[Features]) -> np.ndarray:
        """Return emission scores with shape (languages, words)."""
        sums = (
            np.add.reduceat(
                self.weights.take(slots, 0), lengths_to_offsets(counts)[:-1]
            )
            for slots, counts in features
        )
        return np.ascontiguousarray(sum(sums).T)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position label marginals and expected transition counts. ``is_start`` marks where chains begin."""
    potentials = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions - transitions.max())
    forward = _forward_messages(potentials, exp_transitions, is_start)
    backward = (
        _forward_messages(
            potentials[:, ::-1], exp_transitions.T, np.append(is_start[1:], True)[::-1]
        )[:, ::-1]
        * potentials
    )
    marginals = forward * backward
    left = (forward * potentials)[:, :-1]
    right = backward[:, 1:]
    left = left * (~is_start[1:] / ((exp_transitions.T @ left) * right).sum(axis=0))
    return marginals / marginals.sum(axis=0), exp_transitions * (left @ right.T)


def train(texts: Sequence[str], labels: Sequence[str], seed: int = 0) -> LanguageModel:
    """Fit a model by maximising the conditional likelihood with Adam.

    Each text has one label, so texts are split into snippets and shuffled to simulate code-switching.
    """
    languages = sorted(set(labels))
    words = Texts.of(pa.array(texts, pa.string())).words(NON_PUNCTUATION_TABLE)
    vocab, word_ids = _spellings(words)
    targets = np.repeat(
        np.array([languages.index(label) for label in labels], int), words.counts
    )
    model = LanguageModel(
        tuple(languages),
        np.zeros(((1 << _SLOT_BITS) + 2 * len(languages), len(languages)), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
        *_build_lexicon([vocab[index] for index in word_ids], targets, len(languages)),
    )
    if len(words):
        order, is_start = _shuffle_snippets(
            segment_ids(words.counts), np.random.default_rng(seed)
        )
        _maximise_likelihood(
            model,
            list(model.features(vocab)),
            word_ids[order],
            targets[order],
            is_start,
        )
    return model


def _maximise_likelihood(
    model: LanguageModel,
    features: list[Features],
    word_ids: np.ndarray,
    targets: np.ndarray,
    is_start: np.ndarray,
) -> None:
    active_slots, entry_slot_ids = np.unique(
        np.concatenate([slots for slots, _ in features]), return_inverse=True
    )
    entry_word_ids = np.concatenate([segment_ids(counts) for _, counts in features])
    observed = np.eye(len(model.languages))[:, targets]
    observed_transitions = (observed[:, :-1] * ~is_start[1:]) @ observed[:, 1:].T
    weight_optimiser = _Adam()
    transition_optimiser = _Adam()
    for _ in range(_EPOCHS):
        expected, expected_transitions = forward_backward(
            model.scores(features)[:, word_ids], model.transitions, is_start
        )
        errors = (
            np.bincount(word_ids, row)[entry_word_ids] for row in observed - expected
        )
        gradient = np.column_stack(
            [np.bincount(entry_slot_ids, error) for error in errors]
        ) / len(targets)
        model.weights[active_slots] += weight_optimiser.step(
            gradient - _REGULARIZATION * model.weights[active_slots]
        )
        model.transitions[:] += transition_optimiser.step(
            (observed_transitions - expected_transitions) / len(targets)
        )


class _Adam:
    """Adam optimiser with bias-corrected estimates of the gradient's first and second moments."""

    def __init__(self) -> None:
        self._mean = 0.0
        self._square = 0.0
        self._count = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._count += 1
        self._mean = 0.8 * self._mean + 0.2 * gradient
        self._square = 0.95 * self._square + 0.05 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.95**self._count))
        return _LEARNING_RATE * self._mean / (1 - 0.8**self._count) / (rms + 1e-5)


def _forward_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each position's label distribution given the preceding positions.

    Positions are reshaped into fixed-length lanes that are processed in one vectorised pass, so one long
    text is as fast as many short ones. Each lane is initialised with the previous lane's final message,
    and the pass repeats until convergence: usually twice, and at most once per lane.
    """
    n_labels, n_positions = potentials.shape
    padding = -n_positions % _LANE_WORDS
    grid = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, _LANE_WORDS
    )
    grid = np.ascontiguousarray(grid.transpose(2, 0, 1))
    resets = [
        np.flatnonzero(mask)
        for mask in np.pad(is_start, (0, padding)).reshape(-1, _LANE_WORDS).T
    ]
    messages = np.full(
        (_LANE_WORDS + 1, *grid.shape[1:]), 1 / n_labels, potentials.dtype
    )
    while True:
        for step, reset_lanes in enumerate(resets):
            messages[step][:, reset_lanes] = 1 / n_labels
            outgoing = exp_transitions.T @ (messages[step] * grid[step])
            np.divide(outgoing, outgoing.sum(axis=0), out=messages[step + 1])
        incoming = np.roll(messages[-1], 1, axis=1)
        incoming[:, resets[0]] = 1 / n_labels
        if np.allclose(incoming, messages[0], rtol=1e-6, atol=0):
            return (
                messages[:-1].transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
            )
        messages[0] = incoming


def _spellings(words: Words) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode the words, returning the lowercased vocabulary and each word's index into it."""
    encoded = pc.dictionary_encode(words.column())
    joined = b" ".join(encoded.dictionary.to_numpy(zero_copy_only=False))
    return (
        joined.decode(errors="replace").lower().split(" "),
        encoded.indices.to_numpy(),
    )


def _hash_to_slots(hashes: np.ndarray, template_id: int) -> np.ndarray:
    return (
        (hashes + np.uint64(template_id << 32)) * GOLDEN_RATIO_64
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


def _build_lexicon(
    words: list[str], targets: np.ndarray, n_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the words frequent in any language and their membership matrix, whose last row is for unknown words."""
    entries = [
        entry
        for entry, count in Counter(zip(words, targets.tolist())).items()
        if count >= _MIN_LEXICON_COUNT
    ]
    word_to_row = {
        word: row for row, word in enumerate(sorted({word for word, _ in entries}))
    }
    membership = np.zeros((len(word_to_row) + 1, n_languages), bool)
    for word, language in entries:
        membership[word_to_row[word], language] = True
    return pa.array(list(word_to_row), pa.string()), membership


def _shuffle_snippets(
    text_ids: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into random snippets and shuffle them. Return the word permutation and a chain-start mask."""
    snippet_ids = (
        np.cumsum(
            changes(text_ids) | (rng.random(len(text_ids)) < 1 / _WORDS_PER_SWITCH)
        )
        - 1
    )
    shuffled_ids = rng.permutation(snippet_ids[-1] + 1)[snippet_ids]
    order = np.argsort(shuffled_ids, kind="stable")
    return order, changes(shuffled_ids[order] // _SWITCHES_PER_CHAIN)
