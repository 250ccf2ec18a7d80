"""Mine term pairs, including rare ones, that predict a label jointly but not individually."""

import numpy as np

from barwright.llm.text import Lists, iter_batch_slices

# Number of hard positives (those with the largest model error) used to generate candidate pairs.
_HARD_DOCUMENTS = 256
_MIN_ERROR = 0.3
_MIN_COOCCURRENCES = 4
_NEIGHBORS_PER_TERM = 16
_BLOCK_CELLS = 2**20


def find_discriminative_pairs(
    documents: Lists, labels: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return discriminative term pairs, one per row, and each pair's log-odds ratio for the label.

    Candidates pair each frequent term in the hard positives with its nearest neighbours there. A
    pair is kept if, over all documents, its positive rate significantly exceeds that of both terms.
    """
    hardest_rows = np.argsort(errors, kind="stable")[:_HARD_DOCUMENTS]
    hard_docs = documents.take(hardest_rows[errors[hardest_rows] < -_MIN_ERROR])
    terms = np.flatnonzero(np.bincount(hard_docs.values) >= _MIN_COOCCURRENCES)
    if len(terms) < 2:
        return np.zeros((0, 2), int), np.zeros(0)
    pairs = _find_cooccurring_pairs(
        np.unpackbits(
            _build_document_bitmaps(hard_docs, terms),
            axis=1,
            count=len(hard_docs.sizes),
        )
    )
    bitmaps = _build_document_bitmaps(documents, terms)
    positive_mask = np.packbits(labels)

    def count_documents(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bitwise_count(x).sum(axis=1) for x in (bits & positive_mask, bits)]
        )

    blocks = np.array_split(pairs, len(pairs) * len(positive_mask) // _BLOCK_CELLS + 1)
    positives, support = np.hstack(
        [
            count_documents(bitmaps[block[:, 0]] & bitmaps[block[:, 1]])
            for block in blocks
        ]
    )
    term_positives, term_support = count_documents(bitmaps)
    rate = (positives + 0.1) / (support + 0.2)
    baseline = ((term_positives + 0.1) / (term_support + 0.2))[pairs].max(1)
    log_likelihood_ratio = positives * np.log(rate / baseline) + (
        support - positives
    ) * np.log((1 - rate) / (1 - baseline))
    is_significant = (rate > baseline) & (log_likelihood_ratio > 2 * np.log(len(terms)))
    odds_ratio = (positives / labels.mean() + 1) / (
        (support - positives) / (1 - labels.mean()) + 1
    )
    return terms[pairs[is_significant]], np.log(odds_ratio[is_significant])


def _build_document_bitmaps(documents: Lists, terms: np.ndarray) -> np.ndarray:
    """Build a bitmap of the documents containing each term. ``terms`` must be sorted ascending."""
    bitmaps = np.zeros((len(terms), -(-len(documents.sizes) // 8)), np.uint8)
    for rows in iter_batch_slices(documents.sizes, _BLOCK_CELLS):
        batch = documents.section(rows)
        batch = batch.where(np.isin(batch.values, terms))
        byte, bit = np.divmod(batch.rows + rows.start, 8)
        np.add.at(
            bitmaps, (np.searchsorted(terms, batch.values), byte), np.uint8(128 >> bit)
        )
    return bitmaps


def _find_cooccurring_pairs(incidence: np.ndarray) -> np.ndarray:
    """Pair each row of a binary matrix with its nearest neighbours by column co-occurrence."""
    incidence = incidence.astype(np.float32)
    candidates = []
    counts = incidence.sum(axis=1)
    top_k = min(_NEIGHBORS_PER_TERM, len(incidence))
    for rows in np.array_split(
        np.arange(len(incidence)), len(incidence) ** 2 // _BLOCK_CELLS + 1
    ):
        cooccurrences = incidence[rows] @ incidence.T
        similarity = (cooccurrences >= _MIN_COOCCURRENCES) * cooccurrences**2 / counts
        nearest = np.argpartition(similarity, -top_k, axis=1)[:, -top_k:]
        candidates.append(np.column_stack([np.repeat(rows, top_k), nearest.ravel()]))
    return np.unique(np.sort(np.vstack(candidates), axis=1), axis=0)
