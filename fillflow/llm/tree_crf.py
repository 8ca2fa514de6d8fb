"""A conditional random field on trees, with exact inference by sum-product message passing."""

from dataclasses import dataclass

import numpy as np

from fillflow.llm.arrays import run_offsets
from fillflow.llm.optimize import minimize


class Forest:
    """A batch of trees in one array, each in document order. Messages are vectorized by level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray, features: np.ndarray):
        order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(order, run_offsets(depths[order])[1:-1])
        self.parents, self.features = parents, features


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials for each (feature, state) pair and each (parent state, child state) pair."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def _node_potentials(self, forest: Forest) -> np.ndarray:
        return sum(
            self.feature_weights.take(column, axis=1) for column in forest.features.T
        )

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals by state and node, expected edge counts and the log-normaliser."""
        edge_potentials, log_beliefs = np.exp(self.edge_weights), self._node_potentials(
            forest
        )
        log_normaliser, messages = 0.0, []

        def rescale_beliefs(nodes: np.ndarray) -> np.ndarray:
            nonlocal log_normaliser
            log_values = log_beliefs.take(nodes, axis=1)
            log_normaliser += log_values.max(axis=0).sum()
            return np.exp(log_values - log_values.max(axis=0))

        for level in reversed(forest.levels):
            beliefs, parents = rescale_beliefs(level), forest.parents[level]
            upward, sibling_starts = (
                edge_potentials @ beliefs,
                run_offsets(parents)[:-1],
            )
            log_beliefs[:, parents[sibling_starts]] += np.add.reduceat(
                np.log(upward), sibling_starts, axis=1
            )
            messages.append((level, parents, beliefs, upward))

        marginals, edge_counts = np.empty_like(log_beliefs), np.zeros_like(
            edge_potentials
        )
        root_beliefs = rescale_beliefs(forest.roots)
        marginals[:, forest.roots] = root_beliefs / root_beliefs.sum(axis=0)
        for level, parents, beliefs, upward in reversed(messages):
            downward = marginals.take(parents, axis=1) / upward
            marginals[:, level] = beliefs * (edge_potentials.T @ downward)
            edge_counts += edge_potentials * (downward @ beliefs.T)
        return (
            marginals,
            edge_counts,
            log_normaliser + np.log(root_beliefs.sum(axis=0)).sum(),
        )


def fit_tree_model(
    forest: Forest,
    labels: np.ndarray,
    num_states: int,
    num_features: int,
    penalty: float = 1.0,
) -> TreeModel:
    """Fit the weights to the node ``labels`` by maximum likelihood with L2 regularization."""

    def to_model(params: np.ndarray) -> TreeModel:
        weights = params.reshape(num_states, -1)
        return TreeModel(weights[:, :num_features], weights[:, num_features:])

    def compute_counts(marginals: np.ndarray, edge_counts: np.ndarray) -> np.ndarray:
        feature_counts = [
            sum(
                np.bincount(column, state_probs, num_features)
                for column in forest.features.T
            )
            for state_probs in marginals
        ]
        return np.hstack([feature_counts, edge_counts]).ravel()

    one_hot = np.eye(num_states)[:, labels]
    children = np.concatenate(forest.levels)
    observed_counts = compute_counts(
        one_hot, one_hot[:, forest.parents[children]] @ one_hot[:, children].T
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, edge_counts, log_normaliser = to_model(params).infer(forest)
        loss = log_normaliser - observed_counts @ params + penalty / 2 * params @ params
        return (
            loss,
            compute_counts(marginals, edge_counts) - observed_counts + penalty * params,
        )

    return to_model(minimize(objective, len(observed_counts), tolerance=1e-4))
