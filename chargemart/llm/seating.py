"""Gibbs updates for the seating arrangement of a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating only through the table count per dish, so only those counts are sampled.
Given one auxiliary Gamma variable per restaurant, its dishes are independent: ``c`` customers occupy ``t`` tables
with probability proportional to ``S(c, t) * rate ** t``, where ``S`` is the generalised Stirling number and
the rate is the restaurant's auxiliary variable (``pull``) times the dish's parent probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYorPrior:
    """The prior shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def new_table_weight(self, tables: np.ndarray | float) -> np.ndarray | float:
        return self.strength + self.discount * tables

    def draw_pull(
        self, tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary Gamma variable given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts per dish: exactly up to ``MAX_EXACT_CUSTOMERS``, by saddlepoint approximation above."""
        tables = np.ones(len(customers), np.int64)
        for width in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
            indices = np.flatnonzero((customers > width // 2) & (customers <= width))
            log_weights = self._log_stirling[customers[indices], 1 : width + 1].T
            log_weights = log_weights + np.outer(range(width), np.log(rates[indices]))
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[indices] += (
                cumulative < cumulative[-1] * rng.random(len(indices))
            ).sum(axis=0)
        approx_indices = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
        tables[approx_indices] += self._draw_further_tables(
            customers[approx_indices] - 1, rates[approx_indices], rng
        )
        return tables

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        log_values = np.full(
            (MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf
        )
        log_values[1, 1] = 0
        for n in range(1, MAX_EXACT_CUSTOMERS):
            prev_row = log_values[n, 1 : n + 1]
            log_values[n + 1, 1 : n + 1] = prev_row + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            log_values[n + 1, 2 : n + 2] = np.logaddexp(
                log_values[n + 1, 2 : n + 2], prev_row
            )
        return log_values

    def _draw_further_tables(
        self, extra_customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample extra table counts from a binomial matching their mean and variance at the saddlepoint.

        Table sizes form a Poisson process, tilted by ``z`` so that their expected sum equals the customer count.
        """
        low = np.full(len(extra_customers), -600.0)
        high = np.full(len(extra_customers), 600.0)
        for _ in range(50):
            log_odds = (low + high) / 2
            log_z = -np.logaddexp(0, -log_odds)
            log_one_minus_z = -np.logaddexp(0, log_odds)
            exceeds_target = np.log(rates) + log_z + (
                self.discount - 1
            ) * log_one_minus_z > np.log(extra_customers)
            low = np.where(exceeds_target, low, log_odds)
            high = np.where(exceeds_target, log_odds, high)
        mean = np.minimum(
            -rates / self.discount * np.expm1(self.discount * log_one_minus_z),
            extra_customers,
        )
        trials = np.ceil(
            np.clip(
                mean**2
                / extra_customers
                * (1 + (1 - self.discount) * np.exp(log_odds)),
                mean,
                1e15,
            )
        )
        return np.minimum(
            rng.binomial(trials.astype(np.int64), mean / trials), extra_customers
        )
