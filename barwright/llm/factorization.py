"""A factorization machine (Rendle, 2010) over the hashed terms that a document contains.

Every term has a weight and factors in the slot that it hashes to. A sparsity penalty keeps most of
them at exactly zero, so only the nonzero slots are stored, and only those form the *active set* of
a training step. Between runs of steps, a sweep over all terms activates more based on the residuals.
"""

from dataclasses import dataclass

import numpy as np

from barwright.llm.term_pairs import find_discriminative_pairs
from barwright.llm.text import Lists, iter_batch_slices

# The parameter table has 2**SLOT_BITS slots.
SLOT_BITS = 24

_BATCH_ROWS = 256
_MOMENTUM = 0.9
_PRESENCE_BITS = 18
_MIN_LEVERAGE = 0.5
_SWEEP_TERMS = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each of the ``sweeps`` activates the ``woken`` terms whose weights would reduce the loss most,
    and all pairs that are more predictive jointly than separately. The first also activates the
    ``common`` terms with the highest document frequency, whose factors may capture interactions
    that no single pair shows. Each step masks a ``dropout`` fraction of the terms to prevent
    co-adaptation. The penalty is ``sparsity`` divided by the square root of the number of
    documents, so it scales like chance correlation.
    """

    factors: int = 8
    sweeps: int = 8
    steps_per_sweep: int = 100
    woken: int = 1024
    common: int = 512
    learning_rate: float = 1.0
    sparsity: float = 0.05
    dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A sparse model, in which ``terms`` lists the slots with nonzero parameters, ascending.

    A document's log-odds are the sum of the ``bias``, the ``weights`` of the terms present, and the
    dot product of the ``factors`` of each pair of those terms.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, documents: Lists) -> np.ndarray:
        indexed_docs = _map_terms_to_indices(documents, self.terms).as_sets()
        rows = indexed_docs.rows
        num_docs = len(indexed_docs.sizes)
        linear_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        logits = self.bias + np.bincount(
            rows, linear_weights[indexed_docs.values], num_docs
        )
        for factor in self.factors.T:
            logits += np.bincount(rows, factor[indexed_docs.values], num_docs) ** 2 / 2
        return logits


def fit(
    documents: Lists, labels: np.ndarray, fitting: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Minimise the logistic loss by proximal gradient descent on class-balanced mini-batches.

    ``documents`` hold distinct slots. The penalty sets the parameters of uninformative terms to
    exactly zero, so that a long text does not accumulate score from thousands of neutral words. It
    is weaker for terms that strongly predict the label, alone or in a pair. Terms that occur in
    only one document cannot generalize and are ignored. With one class, only the bias is learned.
    """
    num_positives = int(labels.sum())
    bias = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return FactorizationMachine(
            documents.values[:0], bias, np.zeros(0), np.zeros((0, 0))
        )
    state = _TrainingState(documents, labels, bias, fitting)
    learning_rates = np.linspace(
        fitting.learning_rate, 0, fitting.sweeps * fitting.steps_per_sweep, False
    )
    for sweep, sweep_rates in enumerate(np.split(learning_rates, fitting.sweeps)):
        residuals = state.errors()
        if sweep and fitting.factors:
            state.seed_pairs(residuals)
        state.descend(
            state.wake(residuals, 0 if sweep else fitting.common), sweep_rates.tolist()
        )
    return state.machine()


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class _TrainingState:
    """The ``parameters`` of all ``terms`` of a sample: the weight in column 0, then the factors."""

    def __init__(
        self, documents: Lists, labels: np.ndarray, bias: float, fitting: TrainingConfig
    ):
        terms, doc_freqs = np.unique(documents.values, return_counts=True)
        self.terms = terms[doc_freqs > 1]
        self.uses = doc_freqs[doc_freqs > 1]
        self.labels = labels
        self.bias = bias
        self.fitting = fitting
        self.random = np.random.default_rng(fitting.seed)
        self.parameters = np.zeros((len(self.terms), 1 + fitting.factors), np.float32)
        self.penalty = fitting.sparsity / len(labels) ** 0.5
        self.documents = _map_terms_to_indices(documents, self.terms)
        prior = labels.mean()
        positive_counts = self._sums(labels)
        ratio = (positive_counts / prior + 1) / (
            (self.uses - positive_counts) / (1 - prior) + 1
        )
        self.leverage = np.maximum(np.abs(np.log(ratio)), _MIN_LEVERAGE).astype(
            np.float32
        )

    def machine(self, term_ids: np.ndarray | None = None) -> FactorizationMachine:
        is_active = self.parameters.any(axis=1)
        values = self.parameters[is_active].astype(float)
        term_ids = self.terms if term_ids is None else term_ids
        return FactorizationMachine(
            term_ids[is_active], self.bias, values[:, 0], values[:, 1:]
        )

    def errors(self) -> np.ndarray:
        indexed_model = self.machine(np.arange(len(self.terms), dtype=np.int32))
        return logistic(indexed_model.log_odds(self.documents)) - self.labels

    def wake(self, residuals: np.ndarray, num_common: int) -> np.ndarray:
        """Return the term indices to train next. Newly activated terms get small random factors."""
        sample_weights = 1 / (2 * np.bincount(self.labels)[self.labels])
        is_inactive = ~self.parameters.any(axis=1)
        scaled_gradient = self.leverage * np.abs(self._sums(residuals * sample_weights))
        candidates = np.flatnonzero(is_inactive & (scaled_gradient > self.penalty))
        gains = self._sums(residuals)[candidates] ** 2 / self.uses[candidates]
        activated = np.union1d(
            candidates[np.argsort(-gains, kind="stable")[: self.fitting.woken]],
            np.argsort(-self.uses, kind="stable")[:num_common],
        )
        self.parameters[activated, 1:] = self.random.normal(
            0, 0.02, (len(activated), self.fitting.factors)
        )
        return np.union1d(activated, np.flatnonzero(~is_inactive))

    def seed_pairs(self, residuals: np.ndarray) -> None:
        """Add a shared random direction to the factors of each discriminative pair.

        Gradient descent cannot align them: while one term's factors are zero, so is the gradient
        for the other's.
        """
        for pair, leverage in zip(
            *find_discriminative_pairs(self.documents, self.labels, residuals)
        ):
            direction = self.random.normal(size=self.fitting.factors)
            self.parameters[pair, 1:] += direction / np.linalg.norm(direction) / 2
            self.leverage[pair] = np.maximum(self.leverage[pair], leverage)

    def descend(self, active_set: np.ndarray, learning_rates: list[float]) -> None:
        indexed_docs = _map_terms_to_indices(self.documents, active_set)
        leverage = self.leverage[active_set, None]
        rows_by_class = np.flatnonzero(self.labels == 0), np.flatnonzero(self.labels)
        parameters = self.parameters[active_set]
        velocity = np.zeros_like(parameters)
        for rate in learning_rates:
            rows = np.concatenate(
                [
                    self.random.choice(class_rows, _BATCH_ROWS // 2)
                    for class_rows in rows_by_class
                ]
            )
            batch = indexed_docs.take(rows)
            features = np.zeros((_BATCH_ROWS, len(active_set)), np.float32)
            keep_mask = self.random.random(len(batch.values)) >= self.fitting.dropout
            features[batch.rows, batch.values] = keep_mask

            factors = parameters[:, 1:]
            factor_sums = features @ factors
            linear_weights = parameters[:, 0] - (factors**2).sum(axis=1) / 2
            logits = (
                self.bias + features @ linear_weights + (factor_sums**2).sum(axis=1) / 2
            )
            residuals = ((logistic(logits) - self.labels[rows]) / _BATCH_ROWS).astype(
                np.float32
            )
            gradient = features.T @ np.column_stack(
                [residuals, residuals[:, None] * factor_sums]
            )
            gradient[:, 1:] -= gradient[:, :1] * factors
            gradient /= max(1, np.linalg.norm(gradient))

            velocity = _MOMENTUM * velocity + (1 - _MOMENTUM) * gradient
            self.bias -= rate * float(residuals.sum())
            parameters -= rate * leverage**2 * velocity
            for group in (parameters[:, :1], parameters[:, 1:]):
                norm = np.linalg.norm(group, axis=1, keepdims=True) + 1e-12
                group *= np.maximum(1 - rate * leverage * self.penalty / norm, 0)
        self.parameters[active_set] = parameters

    def _sums(self, doc_values: np.ndarray) -> np.ndarray:
        """For each term, sum ``doc_values`` over the documents that contain it."""
        term_indices, offsets = self.documents
        sums = np.zeros(len(self.terms))
        sizes = self.documents.sizes
        for rows in iter_batch_slices(sizes, _SWEEP_TERMS):
            weights = np.repeat(doc_values[rows], sizes[rows])
            sums += np.bincount(
                term_indices[offsets[rows.start] : offsets[rows.stop]],
                weights,
                len(sums),
            )
        return sums


def _map_terms_to_indices(documents: Lists, terms: np.ndarray) -> Lists:
    """Replace each term with its index in ``terms``, dropping out-of-vocabulary terms."""
    mask = 2**_PRESENCE_BITS - 1
    presence_filter = np.zeros(mask + 1, bool)
    presence_filter[terms & mask] = True
    mapped_batches = []
    for rows in iter_batch_slices(documents.sizes, _SWEEP_TERMS):
        batch = documents.section(rows)
        candidates = batch.where(presence_filter[batch.values & mask])
        indices = np.searchsorted(terms[:-1], candidates.values).astype(np.int32)
        mapped_batches.append(
            Lists(indices, candidates.bounds).where(terms[indices] == candidates.values)
        )
    return Lists.joined(mapped_batches)
