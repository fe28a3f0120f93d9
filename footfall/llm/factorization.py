"""A second-order factorization machine over binary features (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

BATCH_ROWS = 512
LINEAR_LEARNING_RATE = 0.5
FACTOR_LEARNING_RATE = 0.1
FACTOR_INIT_SCALE = 0.01

# The log-likelihood ratio that one of roughly 100,000 features can reach by chance alone.
SIGNIFICANCE_THRESHOLD = 11.5

# The fraction of its naive Bayes weight that a significant feature is initialised with, and the
# confidence floor that scales updates to the other features.
PRIOR_WEIGHT = 0.6
MIN_PRIOR_CONFIDENCE = 0.3


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of a bias, feature weights and pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict a probability per binary feature row. Pairwise interactions take linear time."""
        linear = self.weights - np.square(self.factors).sum(axis=1) / 2
        logits = (
            self.bias
            + features @ linear
            + np.square(features @ self.factors).sum(axis=1) / 2
        )
        return np.exp(-np.logaddexp(0, -logits))


def fit_factorization_machine(
    features: np.ndarray,
    labels: np.ndarray,
    rank: int,
    steps: int,
    weight_penalty: float = 0.2,
    factor_penalty: float = 10.0,
) -> FactorizationMachine:
    """Minimise the log loss, plus an L1 penalty on the weights and an L2 penalty on the factors.

    Weights use FTRL-Proximal (McMahan et al., 2013) and factors use AdaGrad. As in NBSVM (Wang and
    Manning, 2012), weights are initialised from and scaled by naive Bayes log-count ratios. This
    gives a predictive feature weight even if it never occurs alone, and regularises weak features
    more strongly.
    """
    n_samples, n_features = features.shape
    rng = np.random.default_rng(0)
    factors = rng.normal(0, FACTOR_INIT_SCALE, (n_features, rank)).astype(np.float32)
    bias = float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1)))
    weights, ftrl_z = np.zeros((2, n_features), np.float32)
    if labels.all() or not labels.any():
        return FactorizationMachine(bias, weights, np.zeros_like(factors))

    prior, scale = _compute_priors(features, labels)
    bias_grad_sq = 1e-8
    weight_grad_sq = np.float32(1e-8)
    factor_grad_sq = np.float32(1e-4)
    for step in range(1, steps + 1):
        batch = rng.choice(n_samples, min(n_samples, BATCH_ROWS), replace=False)
        rows = features[batch].astype(np.float32)
        predicted = FactorizationMachine(
            bias, prior + weights * scale, factors
        ).probabilities(rows)
        errors = ((predicted - labels[batch]) / len(batch)).astype(np.float32)
        linear_grad = errors @ rows

        bias_grad_sq += float(errors.sum()) ** 2
        bias -= LINEAR_LEARNING_RATE * float(errors.sum()) / bias_grad_sq**0.5

        gradient = linear_grad * scale
        prev_grad_sq = weight_grad_sq
        weight_grad_sq = weight_grad_sq + np.square(gradient)
        ftrl_z += (
            gradient
            - (np.sqrt(weight_grad_sq) - np.sqrt(prev_grad_sq))
            / LINEAR_LEARNING_RATE
            * weights
        )
        thresholded_z = np.maximum(
            np.abs(ftrl_z) - weight_penalty * step / n_samples, 0
        )
        weights = (
            -np.sign(ftrl_z)
            * thresholded_z
            * LINEAR_LEARNING_RATE
            / np.sqrt(weight_grad_sq)
        )

        gradient = rows.T @ (errors[:, None] * (rows @ factors))
        gradient += (factor_penalty / n_samples - linear_grad[:, None]) * factors
        factor_grad_sq = factor_grad_sq + np.square(gradient)
        factors -= FACTOR_LEARNING_RATE * gradient / np.sqrt(factor_grad_sq)
        # Flush tiny factors to zero, since denormal floats would slow down every multiplication.
        factors[np.abs(factors) < 1e-12] = 0
    return FactorizationMachine(bias, prior + weights * scale, factors)


def _compute_priors(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weight's prior and scale from its log-count ratio, weighted by significance."""
    class_counts = np.bincount(labels)[:, None]
    feature_counts = np.array(
        [features[labels == label].sum(axis=0) for label in (0, 1)], float
    )
    negative_rate, positive_rate = feature_counts / class_counts + 1 / len(labels)
    log_ratio = np.log(positive_rate / negative_rate)

    observed = np.array([feature_counts, class_counts - feature_counts]) + 1e-9
    expected = observed.sum(axis=1, keepdims=True) * class_counts / len(labels)
    log_likelihood_ratio = (observed * np.log(observed / expected)).sum(axis=(0, 1))
    confidence = 1 / (1 + np.exp(SIGNIFICANCE_THRESHOLD - log_likelihood_ratio))
    prior = PRIOR_WEIGHT * confidence * log_ratio
    scale = np.maximum(confidence, MIN_PRIOR_CONFIDENCE) * np.abs(log_ratio)
    return prior.astype(np.float32), scale.astype(np.float32)
