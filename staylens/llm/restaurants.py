"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on a seating arrangement only through the table count of each dish. Conditioned on
an auxiliary rate drawn from ``Gamma(strength / discount + T)``, the dishes of a restaurant with ``T``
tables are independent: a dish's ``c`` customers occupy ``t`` tables with probability proportional to
``S(c, t) * dish_rate ** t``. Here ``S`` is the generalised Stirling number, which sums over seating
arrangements, and ``dish_rate`` is the product of the discount, the auxiliary rate and the dish's
probability under the parent distribution. All table counts can therefore be resampled in parallel,
however the data is partitioned (Teh 2006; Buntine and Hutter 2010).
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

# Candidate values of the strength parameter, with a uniform prior over the grid.
STRENGTH_GRID = np.geomspace(0.1, 1e5, 43)

_MAX_EXACT_CUSTOMERS = 128
_WEIGHT_BATCH_SIZE = 1 << 18
_BISECTION_STEPS = 40
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def sample_table_counts(
    customers: np.ndarray,
    dish_rate: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish given its customer count.

    Sampling is exact for up to 128 customers. Stirling numbers take quadratic time, so larger counts
    use a binomial approximation matched to the distribution's saddle-point mean and variance.
    """
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= _MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[customers[exact_idx].astype(np.uint8).argsort(kind="stable")]
    for group_idx in filter(
        len, np.split(exact_idx, np.diff(customers[exact_idx]).nonzero()[0] + 1)
    ):
        count = customers[group_idx[0]]
        log_seating_weights = log_stirling(discount, _MAX_EXACT_CUSTOMERS)[
            count, 1 : count + 1, None
        ]
        for batch_idx in np.array_split(
            group_idx, 1 + len(group_idx) * count // _WEIGHT_BATCH_SIZE
        ):
            log_weights = log_seating_weights + np.arange(count)[:, None] * np.log(
                dish_rate[batch_idx].clip(1e-300)
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[batch_idx] += (
                cumulative < rng.random(len(batch_idx)) * cumulative[-1]
            ).sum(axis=0)
    approx_idx = np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)
    tables[approx_idx] += _sample_additional_tables(
        customers[approx_idx] - 1, dish_rate[approx_idx], discount, rng
    )
    return tables


@cache
def log_stirling(discount: float, most: int) -> np.ndarray:
    """Return log generalised Stirling numbers for up to ``most`` customers, indexed by ``[customers, tables]``."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[1, 1] = 0.0
    for n in range(1, most):
        existing_table_term = log_s[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_s[n + 1, 1 : n + 2] = np.logaddexp(
            np.append(existing_table_term, -np.inf), log_s[n, : n + 1]
        )
    return log_s


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log likelihood of each ``STRENGTH_GRID`` value, given per-restaurant customer and table totals."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        values, counts = np.unique(lengths, return_counts=True)
        return (
            _log_gamma(starts[:, None] + values) - _log_gamma(starts)[:, None]
        ) @ counts

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)


def _sample_additional_tables(
    extra_customers: np.ndarray,
    dish_rate: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's number of tables beyond the first, given its number of customers beyond the first."""
    # Table counts by size are Poisson, conditioned on the customer total. Bisect for the exponential tilt
    # at which the expected total matches the observed one.
    low = np.full(len(extra_customers), -60.0)
    high = np.log(extra_customers / (1 - discount))
    for _ in range(_BISECTION_STEPS):
        odds = np.exp(mid := (low + high) / 2)
        exceeds_total = (
            odds * (1 - discount + dish_rate * (1 + odds) ** -discount)
            > extra_customers
        )
        low = np.where(exceeds_total, low, mid)
        high = np.where(exceeds_total, mid, high)
    occupancy = dish_rate * odds * (1 + odds) ** -discount
    first_table_variance = (1 - discount) * odds * (1 + odds)
    dispersion = 1 + (1 - discount) * odds
    variance = first_table_variance + occupancy * dispersion
    third_cumulant = first_table_variance * (1 + 2 * odds) + occupancy * (
        dispersion**2 + first_table_variance
    )
    mean = -dish_rate * np.expm1(-discount * np.log1p(odds)) / discount + occupancy * (
        third_cumulant / variance - dispersion
    ) / (2 * variance)
    mean = mean.clip(1e-12, extra_customers)
    trials = (
        np.ceil(mean**2 * variance / (occupancy**2).clip(1e-100))
        .clip(np.ceil(mean), extra_customers)
        .astype(np.int64)
    )
    return rng.binomial(trials, mean / trials)
