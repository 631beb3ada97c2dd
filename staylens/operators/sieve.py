"""Bloom filter pre-filtering, so that most non-matching rows of a large table skip the join shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from staylens.operators.skew import fits_broadcast, join_lookup
from staylens.sources.scratch import materialize

# Session config for the maximum number of 64-bit words in a filter. Each word is one row of a broadcast table.
BLOOM_FILTER_WORDS_SETTING = "spark.staylens.sieveWords"
_DEFAULT_WORDS = 1 << 21
# This load gives a false positive rate of about 4%. Shrinking the filter below _FEW_WORDS saves little.
_KEYS_PER_WORD, _FEW_WORDS = 8, 1 << 18
_HASH = "_sieve_hash"
_SLOT = "_sieve_slot"
_WORD = "_sieve_word"
# Each key sets three bits of its word. Shifts use only the low six bits of the shift amount.
_KEY_BITMASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH}, {shift})))" for shift in (40, 48, 56)
)


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys``, implemented with built-in Spark functions only.

    The filter is a table of at most ``spark.staylens.sieveWords`` words regardless of the number of
    keys, so it can always be broadcast. It has no false negatives. False positives increase as it
    fills up, which adds work but never changes a result. If ``key_count`` is given, the filter is
    sized for that many keys.
    """

    def __init__(self, keys: DataFrame, key_count: int | None = None):
        self._types = [field.dataType for field in keys.schema]
        num_words = int(
            keys.sparkSession.conf.get(BLOOM_FILTER_WORDS_SETTING, str(_DEFAULT_WORDS))
        )
        if key_count is not None:
            num_words = min(num_words, max(key_count // _KEYS_PER_WORD, _FEW_WORDS))
        self._slot = pmod(_HASH, lit(num_words))
        hashes = keys.select(xxhash64(*keys.columns).alias(_HASH))
        self._words = materialize(
            hashes.groupBy(self._slot.alias(_SLOT)).agg(
                bit_or(expr(_KEY_BITMASK_EXPR)).alias(_WORD)
            )
        )

    def mark(
        self, rows: DataFrame, flag_col: str, *key_cols: Column | str
    ) -> DataFrame:
        """Add a boolean ``flag_col`` to ``rows`` that is false only if the key is definitely not in the filter."""
        cast_keys = [
            (col(key) if isinstance(key, str) else key).try_cast(dtype)
            for key, dtype in zip(key_cols, self._types)
        ]
        probed = rows.withColumn(_HASH, xxhash64(*cast_keys))
        probed = probed.join(broadcast(self._words), self._slot == col(_SLOT), "left")
        return probed.withColumn(
            flag_col, expr(f"(({_KEY_BITMASK_EXPR}) & ~{_WORD}) <=> 0")
        ).drop(_HASH, _SLOT, _WORD)

    def split(
        self, rows: DataFrame, *key_cols: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches on ``key_cols``."""
        flagged = self.mark(rows, "_sieve_hit", *key_cols)
        return flagged.filter("_sieve_hit").drop("_sieve_hit"), flagged.filter(
            "NOT _sieve_hit"
        ).drop("_sieve_hit")


def rows_among(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``listed`` on ``keys``. Only possible matches are shuffled, even if ``listed`` is large."""
    if fits_broadcast(listed := listed.select(*keys)):
        return join_lookup(rows, listed, keys, "left_semi")
    return _bloom_filtered_join(rows, listed, "left_semi")[0]


def rows_outside(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to ``listed`` on ``keys``. Only possible matches are shuffled, even if ``listed`` is large."""
    if fits_broadcast(listed := listed.select(*keys)):
        return join_lookup(rows, listed, keys, "left_anti")
    false_positives, non_matches = _bloom_filtered_join(rows, listed, "left_anti")
    return non_matches.unionByName(false_positives)


def _bloom_filtered_join(
    rows: DataFrame, listed: DataFrame, how: str
) -> tuple[DataFrame, DataFrame]:
    """Join the possible matches to ``listed``, and return the result along with the definite non-matches."""
    candidates, non_matches = KeyBloomFilter(listed, listed.count()).split(
        rows, *listed.columns
    )
    # Sampling the filtered rows for hot keys would broadcast the Bloom filter a second time.
    return (
        join_lookup(candidates, listed, listed.columns, how, sample_from=rows),
        non_matches,
    )
