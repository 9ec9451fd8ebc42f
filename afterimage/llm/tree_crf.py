"""A tree-structured conditional random field that labels nodes as content (1) or non-content (0).

The score of a labelling is the sum of the feature weights of its content nodes and a pairwise
potential for each parent-child edge. One upward and one downward sum-product pass give exact
marginals. Trees are batched into a single forest and processed level by level.
"""

from dataclasses import dataclass

import numpy as np

from afterimage.llm.arrays import is_run_start

EDGE_KINDS = 2

_TRAINING_STEPS = 150
_LEARNING_RATE = 0.5
_PRIOR_PRECISION = 0.3


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent (-1 for roots), depth, parent edge type and features."""

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    feature_nodes: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return the non-root node indices grouped by depth."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(is_run_start(self.depths[order])))[2:]


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: feature weights, and log potentials indexed by edge type, parent label and child label."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(
        self, forest: Forest, levels: list[np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability and the joint distribution of (parent label, node label)."""
        n_nodes = len(forest.parents)
        levels = levels or forest.levels()
        edge_potentials = self.potentials[forest.kinds]
        # Upward pass: compute each node's log odds given its subtree, and its content probability given each parent label.
        log_odds = np.bincount(
            forest.feature_nodes, self.weights[forest.features], n_nodes
        ).astype(float)
        conditional_probs = np.zeros((n_nodes, 2))
        for nodes in reversed(levels):
            non_content_terms = edge_potentials[nodes, :, 0]
            content_terms = edge_potentials[nodes, :, 1] + log_odds[nodes, None]
            messages = np.logaddexp(non_content_terms, content_terms)
            conditional_probs[nodes] = np.exp(content_terms - messages)
            np.add.at(log_odds, forest.parents[nodes], messages[:, 1] - messages[:, 0])
        # Downward pass: root marginals already cover the whole tree, so propagate them from parents to children.
        content_probs = np.exp(-np.logaddexp(0, -log_odds))
        joint_probs = np.zeros((n_nodes, 2, 2))
        for nodes in levels:
            parent_probs = content_probs[forest.parents[nodes]]
            parent_marginals = np.column_stack((1 - parent_probs, parent_probs))
            content_terms = parent_marginals * conditional_probs[nodes]
            joint_probs[nodes] = np.stack(
                (parent_marginals - content_terms, content_terms), axis=2
            )
            content_probs[nodes] = content_terms[:, 0] + content_terms[:, 1]
        return content_probs, joint_probs


def fit(forest: Forest, labels: np.ndarray, n_features: int) -> TreeModel:
    """Maximise the likelihood of the labels under a Gaussian prior, using full-batch AdaGrad."""
    model = TreeModel(np.zeros(n_features), np.zeros((EDGE_KINDS, 2, 2)))
    levels = forest.levels()
    children = np.flatnonzero(forest.parents >= 0)
    observed_edges = np.zeros_like(model.potentials)
    np.add.at(
        observed_edges,
        (forest.kinds[children], labels[forest.parents[children]], labels[children]),
        1,
    )
    edge_type_one_hot = np.eye(EDGE_KINDS)[:, forest.kinds]
    parameters = (model.weights, model.potentials)
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(_TRAINING_STEPS):
        content_probs, joint_probs = model.marginals(forest, levels)
        gradients = (
            np.bincount(
                forest.features,
                (labels - content_probs)[forest.feature_nodes],
                n_features,
            ),
            observed_edges - np.tensordot(edge_type_one_hot, joint_probs, 1),
        )
        for param, gradient, squared_grad_sum in zip(
            parameters, gradients, squared_grad_sums
        ):
            gradient = gradient - _PRIOR_PRECISION * param
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model
