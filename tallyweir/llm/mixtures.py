"""Vectorized expectation-maximisation (EM) for fitting a sparse mixture to each document.

The input has one row per distinct word in a document, with its likelihood under each component
and its count. `offsets` delimits each document's rows; every document must have at least one.
"""

import numpy as np

from tallyweir.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_MAX_STEPS = 50
_TOLERANCE = 1e-3
_NEW_COMPONENT_WEIGHT = 0.1


def fit_sparse_mixtures(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return each document's mixture proportions, with 0 for unselected components.

    Uses greedy forward selection: start with the most likely component, then add the one with the
    highest potential gain for as long as refitting improves the log-likelihood by more than the
    document's penalty.
    """
    log_likelihoods = np.log(likelihoods)
    doc_log_likelihoods = np.add.reduceat(
        log_likelihoods * counts[:, None], offsets[:-1]
    )
    proportions = np.zeros_like(doc_log_likelihoods)
    active_docs = np.arange(len(doc_log_likelihoods))
    proportions[active_docs, doc_log_likelihoods.argmax(axis=1)] = 1

    while len(active_docs):
        rows, active_offsets = _select_document_rows(active_docs, offsets)
        mixture_likelihoods = _compute_mixture_likelihoods(
            likelihoods[rows], active_offsets, proportions[active_docs]
        )
        # Upper-bound a new component's gain by assigning it only the words it explains better.
        word_gains = (
            np.maximum(log_likelihoods[rows] - np.log(mixture_likelihoods)[:, None], 0)
            * counts[rows, None]
        )
        gain_bounds = np.add.reduceat(word_gains, active_offsets[:-1]) * (
            proportions[active_docs] == 0
        )
        current_loglik = np.add.reduceat(
            np.log(mixture_likelihoods) * counts[rows], active_offsets[:-1], dtype=float
        )
        can_improve = gain_bounds.max(axis=1) > penalties[active_docs]
        active_docs = active_docs[can_improve]
        current_loglik = current_loglik[can_improve]

        candidate = proportions[active_docs] * (1 - _NEW_COMPONENT_WEIGHT)
        candidate[
            np.arange(len(active_docs)), gain_bounds[can_improve].argmax(axis=1)
        ] = _NEW_COMPONENT_WEIGHT
        rows, active_offsets = _select_document_rows(active_docs, offsets)
        candidate, candidate_loglik = run_em(
            likelihoods[rows], counts[rows], active_offsets, candidate
        )
        accepted = candidate_loglik - current_loglik > penalties[active_docs]
        active_docs = active_docs[accepted]
        proportions[active_docs] = candidate[accepted]
    return proportions


def run_em(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    initial_proportions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from `initial_proportions` and return the fitted proportions and log-likelihoods.

    Convergence is checked per document, so results do not depend on how documents are batched.
    """
    proportions = initial_proportions.copy()
    active_docs = np.arange(len(initial_proportions))
    for _ in range(_MAX_STEPS):
        if not len(active_docs):
            break
        rows, active_offsets = _select_document_rows(active_docs, offsets)
        joint = likelihoods[rows] * np.repeat(
            proportions[active_docs], np.diff(active_offsets), axis=0
        )
        joint *= (counts[rows] / np.einsum("ij->i", joint))[:, None]
        expected_counts = np.add.reduceat(joint, active_offsets[:-1])
        updated = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        not_converged = (
            np.abs(updated - proportions[active_docs]).max(axis=1) > _TOLERANCE
        )
        proportions[active_docs] = updated
        active_docs = active_docs[not_converged]
    mixture_likelihoods = _compute_mixture_likelihoods(
        likelihoods, offsets, proportions
    )
    return proportions, np.add.reduceat(
        np.log(mixture_likelihoods) * counts, offsets[:-1], dtype=float
    )


def _compute_mixture_likelihoods(
    likelihoods: np.ndarray, offsets: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    return np.einsum(
        "ij,ij->i", likelihoods, proportions[offsets_to_parent_indices(offsets)]
    )


def _select_document_rows(
    doc_indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)[doc_indices]
    return concat_ranges(offsets[doc_indices], lengths), lengths_to_offsets(lengths)
