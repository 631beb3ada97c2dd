"""Bayesian inference of demand curves from offer outcomes, using grid approximation.

An offer at ``factor`` times the list price is booked with probability

    interest / (1 + (factor / ceiling) ** steepness).

``interest`` is the probability that a guest wants the night at all, and ``ceiling`` is the factor at which
half of those guests decline. Steepness is shared across a market. Each listing has its own interest and
log ceiling, both with normal priors.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce
from itertools import islice
from operator import iadd, imul
from typing import NamedTuple

import numpy as np

# Offers with factors outside this range are treated as logging errors.
LOWEST_FACTOR, HIGHEST_FACTOR = 0.1, 10.0
PRICE_FACTOR_GRID = np.geomspace(LOWEST_FACTOR, HIGHEST_FACTOR, 461)
STEEPNESS_GRID = np.geomspace(0.75, 12, 17)
LOG_CEILING_GRID = np.linspace(-2.4, 2.4, 81)
INTEREST_GRID = np.linspace(0.03, 0.99, 17)

_MIN_RELIABILITY = 0.25
_FACTOR_BATCH_SIZE = 16
# Relative likelihoods are floored at exp(-200), so a product of three does not underflow a double.
_LEAST_LOG_LIKELIHOOD = -200
_LISTINGS_PER_PRODUCT = 3


class OfferOutcomes(NamedTuple):
    """Offer and booking counts for a batch of listings, indexed by ``[listing, factor]``."""

    factors: np.ndarray
    offers: np.ndarray
    taken: np.ndarray


def compute_likelihoods(
    outcomes: OfferOutcomes, steepness: int | None = None
) -> np.ndarray:
    """Compute relative likelihoods, indexed by ``[listing, ceiling, steepness, interest]`` or for one steepness."""

    def compute_batch_log_likelihood(start: int) -> np.ndarray:
        factors, offers, bookings = (
            values[..., start : start + _FACTOR_BATCH_SIZE] for values in outcomes
        )
        log_probs = _log_probability_table(tuple(factors), steepness)
        return np.tensordot(np.stack([bookings, offers - bookings], axis=-1), log_probs)

    likelihoods = reduce(
        iadd,
        map(
            compute_batch_log_likelihood,
            range(0, len(outcomes.factors) or 1, _FACTOR_BATCH_SIZE),
        ),
    )
    for listing_grid in likelihoods:
        listing_grid -= listing_grid.max()
        np.exp(
            listing_grid.clip(_LEAST_LOG_LIKELIHOOD, 0, out=listing_grid),
            out=listing_grid,
        )
    return likelihoods


def normal_weights(
    grid: np.ndarray, centres: np.ndarray | float, std_devs: np.ndarray | float
) -> np.ndarray:
    """Return normalized Gaussian weights over ``grid``, along a new last axis of the broadcast arguments."""
    weights = (grid - np.asarray(centres)[..., None]) ** 2 * (
        -0.5 / np.asarray(std_devs)[..., None] ** 2
    )
    np.exp(weights.clip(-100, 0, out=weights), out=weights)
    weights *= 1 / (weights @ np.ones_like(grid))[..., None]
    return weights


class Prior(NamedTuple):
    """Market-level prior on listing demand parameters. ``steepness`` is an index into ``STEEPNESS_GRID``.

    The prior mean of a log ceiling is ``shift`` plus ``stretch`` times the centre predicted from the listing's peers.
    """

    steepness: int
    shift: float
    stretch: float
    ceiling_spread: float
    interest: float
    interest_spread: float


class PriorGrid(NamedTuple):
    """Candidate values for each field of a ``Prior``, for a grid search over all combinations."""

    steepnesses: np.ndarray
    shifts: np.ndarray
    stretches: np.ndarray
    ceiling_spreads: np.ndarray
    interests: np.ndarray
    interest_spreads: np.ndarray

    def prior(self, flat_index: int) -> Prior:
        """Return the prior corresponding to an index into the ``log_evidence`` result."""
        indices = np.unravel_index(flat_index, tuple(map(len, self)))
        return Prior(*(values[index].item() for values, index in zip(self, indices)))

    def log_evidence(
        self, batches: Iterable[tuple[OfferOutcomes, np.ndarray]]
    ) -> np.ndarray:
        """Return each prior's log marginal likelihood over all ``(outcomes, centres)`` batches, up to a constant."""
        interest_weights = np.vstack(
            normal_weights(
                INTEREST_GRID, self.interests[:, None], self.interest_spreads
            )
        ).T.copy()

        @lru_cache(maxsize=1)
        def get_ceiling_weights(centre: float) -> np.ndarray:
            prior_means = np.add.outer(self.shifts, self.stretches * centre).ravel()
            return normal_weights(
                LOG_CEILING_GRID, prior_means, self.ceiling_spreads[:, None]
            )

        def marginalize_interest(likelihood: np.ndarray) -> np.ndarray:
            return (
                likelihood.reshape(-1, len(INTEREST_GRID)) @ interest_weights
            ).reshape(len(LOG_CEILING_GRID), -1)

        total = np.zeros(
            (
                *get_ceiling_weights(0.0).shape[:2],
                len(STEEPNESS_GRID) * interest_weights.shape[1],
            )
        )
        listing_terms = (
            (get_ceiling_weights(centre), marginalize_interest(likelihood))
            for outcomes, centres in batches
            for likelihood, centre in zip(compute_likelihoods(outcomes), centres)
        )
        while chunk := list(islice(listing_terms, _LISTINGS_PER_PRODUCT)):
            # Process one spread at a time to stay in the CPU cache, and amortize each log over several listings.
            for spread_index, subtotal in enumerate(total):
                product = reduce(
                    imul,
                    (
                        weights[spread_index] @ likelihood
                        for weights, likelihood in chunk
                    ),
                )
                subtotal += np.log(product, out=product)
        return (
            total.reshape(*total.shape[:2], len(STEEPNESS_GRID), -1)
            .swapaxes(0, 2)[self.steepnesses]
            .ravel()
        )


class DemandPosterior:
    """Posterior over the demand parameters of each listing in a batch, given its offer outcomes."""

    def __init__(self, outcomes: OfferOutcomes, prior: Prior, centres: np.ndarray):
        self._prior = prior
        self._expected = prior.shift + prior.stretch * centres
        self._belief = compute_likelihoods(outcomes, prior.steepness)
        self._belief *= normal_weights(
            LOG_CEILING_GRID, self._expected, prior.ceiling_spread
        )[..., None]
        self._belief *= normal_weights(
            INTEREST_GRID, prior.interest, prior.interest_spread
        )
        self._belief /= self._belief.sum(axis=(1, 2), keepdims=True)

    def own_log_ceilings(self) -> np.ndarray:
        """Estimate log ceilings from the outcomes, with a capped correction for shrinkage towards the prior."""
        weights = self._belief.sum(axis=2)
        means = weights @ LOG_CEILING_GRID
        variances = (weights * (LOG_CEILING_GRID - means[:, None]) ** 2).sum(axis=1)
        reliability = 1 - variances / self._prior.ceiling_spread**2
        return self._expected + (means - self._expected) / np.maximum(
            reliability, _MIN_RELIABILITY
        )

    def chances(self) -> np.ndarray:
        """Return the booking probability for each listing at each factor in ``PRICE_FACTOR_GRID``."""
        return self._belief @ INTEREST_GRID @ _acceptance_table(self._prior.steepness)


def _acceptance_probability(
    factor: np.ndarray | float, log_ceiling: np.ndarray, steepness: np.ndarray | float
) -> np.ndarray:
    return 1 / (1 + np.exp(steepness * (np.log(factor) - log_ceiling)))


@lru_cache(maxsize=len(STEEPNESS_GRID))
def _acceptance_table(steepness: int) -> np.ndarray:
    return _acceptance_probability(
        PRICE_FACTOR_GRID, LOG_CEILING_GRID[:, None], STEEPNESS_GRID[steepness]
    )


@lru_cache(maxsize=4)
def _log_probability_table(
    factors: tuple[float, ...], steepness: int | None
) -> np.ndarray:
    selector = np.s_[:, :, slice(None) if steepness is None else steepness]
    return np.reshape(
        [_log_probabilities(factor)[selector] for factor in factors],
        (-1, *_log_probabilities(1.0)[selector].shape),
    )


@lru_cache(maxsize=128)
def _log_probabilities(factor: float) -> np.ndarray:
    booking_probs = (
        _acceptance_probability(factor, LOG_CEILING_GRID[:, None], STEEPNESS_GRID)[
            ..., None
        ]
        * INTEREST_GRID
    )
    return np.array([np.log(booking_probs), np.log1p(-booking_probs)])
