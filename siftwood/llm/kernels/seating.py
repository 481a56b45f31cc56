"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating only through the table count of each dish, so those counts are the
sampler state (Gasthaus and Teh, 2010). In a restaurant with strength theta and discount d, whose parent
assigns dish w probability G(w), the table counts t(w) have probability proportional to

    Gamma(theta / d + sum_w t(w)) * prod_w [S(c(w), t(w)) * (d * G(w)) ** t(w)]

where c(w) is the customer count and S denotes the generalised Stirling numbers. Writing the gamma function
as an integral introduces one auxiliary variable per restaurant, sampled by ``draw_appetite``. Dishes are
conditionally independent given this variable, so they can be resampled in parallel on any number of machines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from siftwood.kernels.arrays import positions_by_value

# Above this many customers, a dish's table count is sampled from an asymptotic approximation.
MAX_EXACT_CUSTOMERS = 256

_CELLS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class RestaurantPrior:
    """The Pitman-Yor prior shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "A discount lies strictly between 0 and 1, and a strength is positive"
            )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a dish's predictive probability, given its counts and the restaurant totals."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_appetite(self, total_tables, rng: np.random.Generator):
        return rng.gamma(self.strength / self.discount + total_tables)

    def draw_weights(
        self, customers, tables, rates, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample unnormalised weights for the restaurant's distribution over dishes, given its seating.

        The mass of unoccupied tables is approximated by a gamma distribution with the same mean and variance.
        """
        scale = 1 - self.discount
        unoccupied_mass = rng.gamma(
            rates * self.discount / scale, scale, np.shape(customers)
        )
        return rng.gamma(customers - self.discount * tables) + unoccupied_mass

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample each dish's table count. Each rate is the auxiliary variable times the parent probability."""
        tables = np.minimum(customers, 1)
        rates = np.maximum(rates, 1e-300)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
        stirling = self.log_stirling(int(customers[exact_idx].max(initial=1)))
        for count, positions in positions_by_value(customers[exact_idx]):
            for dishes in np.array_split(
                exact_idx[positions], -(-len(positions) * count // _CELLS_PER_CHUNK)
            ):
                log_weights = np.outer(
                    np.arange(count), np.log(self.discount * rates[dishes])
                )
                log_weights += stirling[count, 1 : count + 1, None]
                cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[dishes] = 1 + (
                    cumulative < rng.random(len(dishes)) * cumulative[-1]
                ).sum(axis=0)
        approx_mask = customers > MAX_EXACT_CUSTOMERS
        tables[approx_mask] = self._draw_many(
            customers[approx_mask], rates[approx_mask], rng
        )
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Return a lookup table of log generalised Stirling numbers.

        Entry (c, t) is the log of the total weight of all ways to seat c customers at t tables.
        """
        table = np.full((max_customers + 1, max_customers + 1), -np.inf)
        table[1, 1] = 0
        for n in range(1, max_customers):
            prev_row = table[n, 1 : n + 1]
            table[n + 1, 1 : n + 1] = prev_row + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            table[n + 1, 2 : n + 2] = np.logaddexp(table[n + 1, 2 : n + 2], prev_row)
        return table

    def _draw_many(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for dishes with many customers, using a saddle-point approximation.

        Each customer after the first either opens a new table or joins an existing one. The count of the
        rarer outcome is sampled with the saddle-point mean and variance.
        """
        d, n_remaining = self.discount, customers - 1
        low = np.full(len(rates), -700.0)
        high = np.zeros(len(rates))
        for _ in range(60):
            mid = (low + high) / 2
            is_below_root = (
                rates * d * np.exp((d - 1) * mid) * -np.expm1(mid) > n_remaining
            )
            low = np.where(is_below_root, mid, low)
            high = np.where(is_below_root, high, mid)
        saddle = np.exp(low)
        mean_new_tables = np.minimum(rates * -np.expm1(d * low), n_remaining)
        variance = mean_new_tables - n_remaining * saddle / (
            saddle + (1 - d) * (1 - saddle)
        )
        minority_count = np.minimum(
            _sample_count(
                np.minimum(mean_new_tables, n_remaining - mean_new_tables),
                variance,
                rng,
            ),
            n_remaining,
        )
        return 1 + np.where(
            2 * mean_new_tables <= n_remaining,
            minority_count,
            n_remaining - minority_count,
        )


def _sample_count(
    mean: np.ndarray, variance: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample from a binomial where the variance is below the mean, and from a negative binomial otherwise."""
    mean = np.maximum(mean, 1e-12)
    dispersion = np.clip(
        np.abs(variance / mean - 1), 1e-6, np.where(variance < mean, 1, 1e3)
    )
    trials = np.ceil(mean / dispersion).astype(np.int64)
    binomial_samples = rng.binomial(trials, np.minimum(mean / trials, 1))
    return np.where(
        variance < mean,
        binomial_samples,
        rng.poisson(rng.gamma(mean / dispersion, dispersion)),
    )
