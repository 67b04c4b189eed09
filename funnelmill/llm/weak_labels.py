"""Aggregate votes from heuristic labelling functions without ground truth (based on Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior pseudo-counts of correct and total votes per labelling function. They prevent label switching and keep a
# single-class corpus from being split into two classes.
_PRIOR_RIGHT, _PRIOR_VOTES = 4.0, 5.0
# Lower bound on the sum of a labelling function's per-class accuracies, so a vote never favours the opposite class.
_MIN_ACCURACY_SUM = 1.01
_TOLERANCE = 1e-8
_MAX_STEPS = 100_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labelling function's accuracy on good and bad documents.

    Assumes that labelling functions make independent errors and that abstentions are uninformative.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximisation over distinct vote patterns and their document counts."""
        prob_good = 0.5 ** (votes == BAD).sum(axis=1)
        for _ in range(_MAX_STEPS):
            model = cls._most_likely(
                votes, counts * prob_good, counts * (1 - prob_good)
            )
            previous_prob_good = prob_good
            prob_good = model.posterior(votes)
            if np.allclose(previous_prob_good, prob_good, rtol=0, atol=_TOLERANCE):
                return model
        raise ArithmeticError(f"the label model did not converge in {_MAX_STEPS} steps")

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
    ) -> "LabelModel":
        def estimate_accuracy(counts: np.ndarray, label: int) -> np.ndarray:
            return (counts @ (votes == label) + _PRIOR_RIGHT) / (
                counts @ (votes != ABSTAIN) + _PRIOR_VOTES
            )

        good_accuracy = np.maximum(estimate_accuracy(good_counts, GOOD), 0.5)
        bad_accuracy = np.maximum(
            estimate_accuracy(bad_counts, BAD), _MIN_ACCURACY_SUM - good_accuracy
        )
        return cls(
            (good_counts.sum() + 1) / (good_counts.sum() + bad_counts.sum() + 2),
            good_accuracy,
            bad_accuracy,
        )
