"""A generative model of noisy, correlated labelling functions (LFs), conditioned on a document's latent label.

Within each class the votes follow a dependency tree: each LF depends on the label and on one other LF, so correlated
LFs are not double-counted. Expectation-maximisation fits the tree (Chow and Liu, 1968), the probabilities and the
class balance. It needs only the document count for each combination of votes.
"""

from dataclasses import dataclass, replace

import numpy as np

_INDEPENDENT_STEPS, _MAX_STEPS = 2, 200
_TOLERANCE = 1e-6
# Prior probability that an LF flags a negative and a positive document, respectively.
_ASSUMED_RATES = np.array([0.01, 0.5])


@dataclass(frozen=True)
class LabelModel:
    """The class priors ``prior[y]`` and the class-conditional vote distributions.

    ``joint[y, i, j, a, b]`` is the probability that LFs ``i`` and ``j`` vote ``a`` and ``b`` given class ``y``. LF
    ``j`` depends on ``parents[j]``, or on no other LF if ``parents[j] == j``.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to rows of 0/1 ``votes``, their document ``counts`` and their ``labels`` (NaN if unknown).

        The first iterations assume independent LFs, so agreement is attributed to the label first, and only the
        residual agreement to dependencies between LFs.
        """
        is_labelled = ~np.isnan(labels)
        p_positive = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
        for step in range(_MAX_STEPS):
            model = cls._estimate(
                votes, np.array([1 - p_positive, p_positive]) * counts
            )
            if step < _INDEPENDENT_STEPS:
                model = replace(model, parents=np.arange(votes.shape[1]))
            previous = p_positive
            p_positive = np.where(is_labelled, labels, model.posterior(votes))
            if (
                step >= _INDEPENDENT_STEPS
                and np.abs(p_positive - previous).max(initial=0) < _TOLERANCE
            ):
                break
        return model

    @property
    def vote_rates(self) -> np.ndarray:
        """The positive vote rate per class and LF: false positive rates in row 0, true positive rates in row 1."""
        return np.einsum("yii->yi", self.joint[..., 1, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF agrees with the latent label."""
        false_positive_rate, true_positive_rate = self.vote_rates
        return (
            self.prior[0] * (1 - false_positive_rate)
            + self.prior[1] * true_positive_rate
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after conditioning on the label."""
        class_covariances = self.joint[..., 1, 1] - np.einsum(
            "yi,yj->yij", self.vote_rates, self.vote_rates
        )
        covariance = np.tensordot(self.prior, class_covariances, 1)
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        marginals = np.einsum("yiiaa->yia", self.joint)
        likelihood = self.prior[:, None]
        for lf, parent in enumerate(self.parents):
            p_parent = 1 if parent == lf else marginals[:, parent, votes[:, parent]]
            likelihood = (
                likelihood
                * self.joint[:, parent, lf, votes[:, parent], votes[:, lf]]
                / p_parent
            )
        return likelihood[1] / likelihood.sum(axis=0)

    @classmethod
    def _estimate(cls, votes: np.ndarray, expected_counts: np.ndarray) -> "LabelModel":
        """Run the M-step: estimate the model from the expected document counts per class and row of votes."""
        n_lfs = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=-1).reshape(len(votes), 2 * n_lfs)
        pair_counts = np.array(
            [(one_hot.T * weights) @ one_hot for weights in expected_counts]
        )
        pair_counts = pair_counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(
            0, 1, 3, 2, 4
        )
        # Avoid zero probabilities by smoothing with one pseudo-document per class, on which the LFs are independent.
        prior_rates = np.stack([1 - _ASSUMED_RATES, _ASSUMED_RATES], axis=-1)
        is_same_lf = np.eye(n_lfs, dtype=bool)[:, :, None, None]
        pseudocounts = np.array(
            [
                np.where(is_same_lf, np.diag(rates), np.outer(rates, rates))
                for rates in prior_rates
            ]
        )
        class_sizes = expected_counts.sum(axis=1) + 1
        prior = class_sizes / class_sizes.sum()
        joint = (pair_counts + pseudocounts) / class_sizes[:, None, None, None, None]
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yijab->ij",
            prior,
            joint * np.log(np.where(joint > 0, joint / marginal_product, 1)),
        )
        return cls(prior, joint, _maximum_spanning_tree(mutual_info))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[node], in_tree[node] = parent, True
    return parents
