"""A conditional random field (CRF) with inference by sum-product loopy belief propagation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 10
_CONVERGENCE_TOLERANCE = 0.05


@dataclass(frozen=True)
class Graph:
    """The node features and typed edges of a CRF.

    ``features[t, n]`` is node n's feature for template t. ``edges[k]`` holds the endpoints of the
    edges of type k.

    ``followers`` are leaf nodes at the second endpoint of their only edge. That edge is normalised
    per label of its first endpoint (the parent), so a follower's label depends on the parent's
    label without influencing it.
    """

    features: np.ndarray
    edges: Sequence[np.ndarray]
    followers: Sequence[int] = ()


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: ``unary[label, feature]`` and ``pairwise[edge type, label, label]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def labels(self, graph: Graph) -> np.ndarray:
        """Return each node's most probable label, conditioning followers on the parent's label."""
        labels = self._propagate(graph)[0].argmax(axis=0)
        for log_potential, endpoints in zip(self.pairwise, graph.edges):
            parents, followers = endpoints[:, np.isin(endpoints[1], graph.followers)]
            unary_scores = sum(
                self.unary.take(template[followers], axis=1)
                for template in graph.features
            )
            labels[followers] = (
                unary_scores + log_potential[labels[parents]].T
            ).argmax(axis=0)
        return labels

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals ``[label, node]`` and expected label pair counts per edge type."""
        beliefs, messages = self._propagate(graph)
        pair_counts = []
        for potential, endpoints, incoming in zip(
            np.exp(self.pairwise), graph.edges, messages
        ):
            first, second = (
                _softmax(beliefs[:, endpoints[side]] - incoming[side])
                for side in (0, 1)
            )
            normalisers = (first * (potential @ second)).sum(axis=0)
            pair_counts.append(potential * ((first / normalisers) @ second.T))
        return _softmax(beliefs), np.array(pair_counts)

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return log beliefs and, per edge type, the incoming log messages at both endpoints.

        An edge is recomputed only after a message to one of its endpoints changes by more than the
        convergence tolerance. Converged subgraphs are therefore skipped, and each subgraph's
        result is independent of the rest of the batch.
        """
        beliefs = sum(self.unary.take(template, axis=1) for template in graph.features)
        messages = [
            np.zeros((2, len(beliefs), endpoints.shape[1]), np.float32)
            for endpoints in graph.edges
        ]
        for potential, endpoints, incoming in zip(
            np.exp(self.pairwise), graph.edges, messages
        ):
            # Record each follower's message as received without adding it to the parent's belief.
            is_follower_edge = np.isin(endpoints[1], graph.followers)
            message = np.log(
                potential @ _softmax(beliefs[:, endpoints[1, is_follower_edge]])
            )
            incoming[0][:, is_follower_edge] = message - message[0]
        changed = np.ones(beliefs.shape[1], bool)
        for _ in range(_MAX_SWEEPS):
            active, changed = changed, np.zeros_like(changed)
            for potential, endpoints, incoming in zip(
                np.exp(self.pairwise), graph.edges, messages
            ):
                active_edges = np.flatnonzero(active[endpoints].any(axis=0))
                for source, target, transition in (
                    (0, 1, potential.T),
                    (1, 0, potential),
                ):
                    senders = endpoints[source, active_edges]
                    receivers = endpoints[target, active_edges]
                    cavity = beliefs.take(senders, axis=1) - incoming[source].take(
                        active_edges, axis=1
                    )
                    message = np.log(transition @ _softmax(cavity))
                    message -= message[0].copy()
                    deltas = message - incoming[target].take(active_edges, axis=1)
                    incoming[target][:, active_edges] = message
                    for belief, delta in zip(beliefs, deltas):
                        np.add.at(belief, receivers, delta)
                    changed[
                        receivers[np.abs(deltas).max(axis=0) > _CONVERGENCE_TOLERANCE]
                    ] = True
            if not changed.any():
                break
        return beliefs, messages


def fit_random_field(
    graph: Graph,
    true_labels: np.ndarray,
    label_count: int,
    feature_count: int,
    steps: int = 120,
    l2_penalty: float = 0.1,
) -> RandomField:
    """Fit a CRF by maximising the L2-regularised likelihood of ``true_labels`` with Adam.

    The gradient is the observed counts minus the expected counts from belief propagation.
    """
    shapes = (label_count, feature_count), (len(graph.edges), label_count, label_count)
    params = [np.zeros(shape, np.float32) for shape in shapes]
    crf = RandomField(*params)
    observed_pairs = np.zeros_like(crf.pairwise)
    for counts, endpoints in zip(observed_pairs, graph.edges):
        np.add.at(counts, tuple(true_labels[endpoints]), 1)
    moments = [np.zeros((2, *shape)) for shape in shapes]
    for step in range(1, steps + 1):
        node_marginals, expected_pairs = crf.marginals(graph)
        errors = (np.arange(label_count)[:, None] == true_labels) - node_marginals
        unary_gradient = [
            sum(
                np.bincount(template, error, feature_count)
                for template in graph.features
            )
            for error in errors
        ]
        learning_rate = 0.3 * (1 - step / (steps + 1))
        gradients = np.array(unary_gradient), observed_pairs - expected_pairs
        for weights, gradient, (mean, mean_square) in zip(params, gradients, moments):
            gradient = gradient - l2_penalty * weights
            mean += 0.2 * (gradient - mean)
            mean_square += 0.1 * (gradient**2 - mean_square)
            weights += (
                learning_rate
                * mean
                / (1 - 0.8**step)
                / (np.sqrt(mean_square / (1 - 0.9**step)) + 1e-8)
            )
    return crf


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return exp_scores / exp_scores.sum(axis=0)
