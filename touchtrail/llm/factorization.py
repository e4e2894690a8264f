"""A factorization machine over sets of terms (Rendle, "Factorization Machines", 2010).

The log-odds of a text are a bias, plus a weight for each of its terms, plus the dot product of the
factor vectors of each pair of its terms. The sum over pairs takes linear time: it is half of the
squared sum of the vectors less the sum of their squares.

A long text has thousands of terms that mean nothing, and their noise must not add up. So a weight
moves only as freely as its term goes with the label beyond chance, and factor vectors are shrunk
towards zero after every step, where they stay unless their gradient keeps one direction. In long
texts, pairs stand out only if the factors are kept to terms that go with the label as well.
"""

from collections.abc import Iterable, Sequence
from itertools import batched, compress
from typing import NamedTuple

import numpy as np

_BATCH_TEXTS = 256
_WEIGHT_LEARNING_RATE = 6.0
_MIN_UPDATE_SCALE = 0.01
_FACTOR_INIT_SCALE = 0.005
# Vectors start out at random, and get this many steps to find their direction.
_WARM_UP_STEPS = 50


class FactorizationMachine(NamedTuple):
    """``weights`` has an entry per term; ``factors`` has a column for each of the first terms."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        """The chance of label 1 for each text, which is given as the numbers of its terms."""
        passes = (_Pass(self, batch) for batch in batched(texts, _BATCH_TEXTS))
        return np.concatenate([np.empty(0), *(found.chances for found in passes)])

    def loss(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> float:
        """The total log loss."""
        return float(-np.log(1e-9 + 1 - np.abs(self.chances(texts) - labels)).sum())


class Hyperparameters(NamedTuple):
    """How freely the factors move.

    Only terms that go with the label by ``doubt`` standard errors get any; with 0, all terms do,
    which suits short texts. ``pace`` is the step in a text of one such term, and ``shrinkage`` the
    pull to zero against a gradient of mere noise.
    """

    doubt: float
    pace: float
    shrinkage: float


class Trainer:
    """Mini-batch descent of the log loss, with adaptive steps, on a sample that fits in a task.

    ``support`` counts the texts that have each term. The first ``paired_terms`` get factors.
    """

    def __init__(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        support: np.ndarray,
        paired_terms: int,
        rank: int,
        setting: Hyperparameters,
    ) -> None:
        self.texts = texts
        self.labels = labels
        self.random = np.random.default_rng(0)
        positive = count_document_frequencies(compress(texts, labels), len(support))
        # More texts bring more terms that could be lucky, so more is asked of each.
        doubt = np.sqrt(1.5 * np.log(len(texts)))
        self.leeway = _MIN_UPDATE_SCALE + _wilson_association_score(
            positive, support, doubt
        )

        share = support[:paired_terms] / len(texts)
        is_telling = (
            _wilson_association_score(positive, support, setting.doubt)[:paired_terms]
            > 0
        )
        freedom = (1 - share) * (is_telling | (setting.doubt == 0))
        self.factor_steps = setting.pace * freedom / np.sqrt(max(share @ freedom**2, 1))
        self.pull = setting.shrinkage * np.sqrt(min(1, _BATCH_TEXTS / len(texts)))
        factors = (
            self.random.normal(0, _FACTOR_INIT_SCALE, (rank, paired_terms)) * freedom
        )
        odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        self.machine = FactorizationMachine(
            np.log(odds), np.zeros(len(support)), factors
        )

        self.steps_taken, self.bias_squares = 0, 1.0
        self.weight_squares = np.ones(len(support))
        self.factor_squares = np.zeros(paired_terms)

    def descend(self, examples: np.ndarray, steps: int) -> FactorizationMachine:
        """Take ``steps`` on random batches of the texts with the numbers ``examples``."""
        for _ in range(steps):
            drawn = self.random.choice(
                examples, min(_BATCH_TEXTS, len(examples)), replace=False
            )
            self._step(
                _Pass(self.machine, [self.texts[n] for n in drawn]), self.labels[drawn]
            )
        return self.machine

    def _step(self, batch: "_Pass", labels: np.ndarray) -> None:
        bias, weights, factors = self.machine
        gradient = batch.gradient(labels)
        self.steps_taken += 1

        self.bias_squares += gradient.bias**2
        bias = bias - gradient.bias / np.sqrt(self.bias_squares)

        scaled = self.leeway * gradient.weights
        self.weight_squares += scaled**2
        weights = weights - _WEIGHT_LEARNING_RATE * self.leeway * scaled / np.sqrt(
            self.weight_squares
        )

        memory = max(0.1, 1 / self.steps_taken)
        self.factor_squares += memory * (
            np.square(gradient.factors).sum(0) - self.factor_squares
        )
        moves = (
            gradient.factors * self.factor_steps / np.sqrt(self.factor_squares + 0.01)
        )
        # One long text pushes all its terms the same way. Its sum of vectors may move by 1 at most.
        farthest = np.sqrt(
            np.max(sum(np.square(batch.per_text(move)) for move in moves))
        )
        factors = factors - moves / max(farthest, 1)
        pull = self.factor_steps * self.pull * min(1, self.steps_taken / _WARM_UP_STEPS)
        factors *= np.maximum(0, 1 - pull / (np.linalg.norm(factors, axis=0) + 1e-12))
        self.machine = FactorizationMachine(bias, weights, factors)


class _Pass:
    """A machine's ``chances`` for a batch of texts, with what their gradient needs."""

    def __init__(
        self, machine: FactorizationMachine, texts: Sequence[np.ndarray]
    ) -> None:
        self.machine = machine
        self.terms = _concatenate_terms(texts)
        self.count = len(texts)
        self.rows = np.repeat(
            np.arange(self.count), np.fromiter(map(len, texts), np.int64)
        )
        is_paired = self.terms < machine.factors.shape[1]
        self.paired, self.paired_rows = self.terms[is_paired], self.rows[is_paired]

        self.sums = [self.per_text(factor) for factor in machine.factors]
        pairs = sum(map(np.square, self.sums)) - self.per_text(
            np.square(machine.factors).sum(0)
        )
        singles = np.bincount(self.rows, machine.weights[self.terms], self.count)
        self.chances = 0.5 + 0.5 * np.tanh((machine.bias + singles + pairs / 2) / 2)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of ``values`` over its terms that have factors."""
        return np.bincount(self.paired_rows, values[self.paired], self.count)

    def gradient(self, labels: np.ndarray) -> FactorizationMachine:
        """Of the total log loss. A term's vector is drawn by the sum of its partners' vectors."""
        errors = self.chances - labels
        factors = self.machine.factors
        weights = np.bincount(self.terms, errors[self.rows], len(self.machine.weights))
        partners = -factors * weights[: factors.shape[1]]
        for partner, sums in zip(partners, self.sums, strict=True):
            partner += np.bincount(
                self.paired, (errors * sums)[self.paired_rows], len(partner)
            )
        return FactorizationMachine(errors.sum(), weights, partners)


def count_document_frequencies(texts: Iterable[np.ndarray], terms: int) -> np.ndarray:
    """In how many of ``texts`` each term occurs."""
    counts = np.zeros(terms, np.int32)
    for text in texts:
        counts[text] += 1
    return counts


def _wilson_association_score(
    positive: np.ndarray, support: np.ndarray, errors: float
) -> np.ndarray:
    """From 0 to 1: how far the lower Wilson bound of a term's share of label 1 beats the usual."""
    usual = positive.sum() / (support.sum() + 1)
    square = errors**2
    margin = errors * np.sqrt(positive * (1 - positive / support) + square / 4)
    lower = (positive + square / 2 - margin) / (support + square)
    return np.maximum(0, (lower - usual) / (1 - usual))


def _concatenate_terms(texts: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *texts])
