"""Aggregate the votes of heuristic labellers without ground-truth labels, following Dawid and Skene (1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = 0, 1, 2
# Limits the number of distinct vote patterns to 3 ** 12.
MAX_LABELLERS = 12

# Prior pseudo-counts of each labeller's votes (bad, abstain, good) on bad and good rows. They assume that labellers are
# right more often than not, which makes the two classes identifiable and stabilizes the fit on very small corpora.
_PRIOR_VOTES = np.array([[6.0, 3.0, 1.0], [0.1, 3.0, 6.9]])
_PRIOR_ROWS = np.array([1.0, 1.0])
_MAX_UNOPPOSED_FRACTION = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Class priors for bad and good rows (``shares``) and P(vote | class) as ``chances[labeller, class, vote]``."""

    shares: np.ndarray
    chances: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return each labeller's accuracy, excluding abstentions."""
        joint_probs = self.chances * self.shares[:, None]
        return (joint_probs[:, 0, BAD] + joint_probs[:, 1, GOOD]) / joint_probs[
            :, :, [BAD, GOOD]
        ].sum(axis=(1, 2))

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good row and the log-likelihood ratio for each labeller and vote."""
        return float(np.log(self.shares[1] / self.shares[0])), np.log(
            self.chances[:, 1] / self.chances[:, 0]
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        prior_log_odds, log_ratios = self.log_odds()
        return 1 / (
            1
            + F.exp(
                -sum(
                    (
                        F.lit(row)[votes[index]]
                        for index, row in enumerate(log_ratios.tolist())
                    ),
                    prior_log_odds,
                )
            )
        )


def fit_label_model(
    df: DataFrame, votes: Column, num_labellers: int, max_iter: int = 500
) -> LabelModel:
    """Estimate each labeller's reliability from the votes on all rows, using expectation-maximisation (EM).

    The model needs only the count of each vote pattern, so the corpus is aggregated once for all iterations. EM finds
    two classes even in a corpus with no bad rows. If many rows in the inferred bad class have no ``BAD`` vote, the
    split does not reflect quality, and the model is refitted with those rows fixed as good.
    """
    if num_labellers > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers are supported")
    pattern_counts = sorted(df.groupBy(votes.alias("votes")).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, num_labellers
    )
    counts = np.array([count for _, count in pattern_counts], float)
    has_no_bad_votes = (patterns != BAD).all(axis=1)
    model, prob_good = _run_em(
        patterns, counts, np.zeros_like(has_no_bad_votes), max_iter
    )
    expected_bad_counts = (1 - prob_good) * counts
    if (
        expected_bad_counts[has_no_bad_votes].sum()
        > _MAX_UNOPPOSED_FRACTION * expected_bad_counts.sum()
    ):
        model, _ = _run_em(patterns, counts, has_no_bad_votes, max_iter)
    return model


def _run_em(
    patterns: np.ndarray, counts: np.ndarray, is_fixed_good: np.ndarray, max_iter: int
) -> tuple[LabelModel, np.ndarray]:
    """Run EM and return the fitted model and each pattern's probability of being good.

    The initial probabilities heavily penalize every ``BAD`` vote.
    """
    one_hot_votes = np.eye(3)[patterns]
    prob_good = 0.9 * 0.2 ** (patterns == BAD).sum(axis=1)
    for _ in range(max_iter):
        soft_labels = np.maximum(prob_good, is_fixed_good)
        class_weights = (
            np.column_stack((1 - soft_labels, soft_labels)) * counts[:, None]
        )
        vote_counts = (
            np.einsum("pc,plv->lcv", class_weights, one_hot_votes) + _PRIOR_VOTES
        )
        class_counts = class_weights.sum(axis=0) + _PRIOR_ROWS
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )

        prior_log_odds, log_ratios = model.log_odds()
        prev_prob_good = prob_good
        prob_good = 1 / (
            1
            + np.exp(
                -prior_log_odds - np.einsum("plv,lv->p", one_hot_votes, log_ratios)
            )
        )
        if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-7):
            break
    return model, prob_good
