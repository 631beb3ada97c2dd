"""Sets of days encoded as bitmasks, for finding runs and gaps without shuffling a row per day.

Grouping by ``day_word_index`` and aggregating ``day_bitmask`` with ``bit_or`` packs two months into one
64-bit word before the shuffle, and also deduplicates repeated days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, unix_date

# Leave the top two bits unset so that adding 1 to a mask cannot overflow.
_DAYS_PER_WORD = 62


def day_word_index(date_col: str) -> Column:
    """Return the index of the 64-bit word that contains a date, aliased as ``word``."""
    return floor(unix_date(date_col) / _DAYS_PER_WORD).cast("int").alias("word")


def day_bitmask(date_col: str) -> Column:
    """Return the single-bit mask for a date within its word."""
    return expr(f"shiftleft(1L, pmod(unix_date({date_col}), {_DAYS_PER_WORD}))")


def explode_day_runs(df: DataFrame, mask_col: str) -> DataFrame:
    """Explode each bitmask in ``mask_col`` into one row per run of consecutive days.

    Adds ``first_day``, ``last_day`` and ``opens_word``, which flags the first run in a word. A run that
    crosses a word boundary is returned as two rows with adjacent date ranges.
    """
    run_length = "bit_count(_rest & ~(_rest + 1))"
    return (
        df.selectExpr("*", f"explode(sequence(0, {_DAYS_PER_WORD - 1})) AS _bit")
        .filter(f"getbit({mask_col} & ~shiftleft({mask_col}, 1), _bit) = 1")
        .selectExpr(
            "*",
            f"shiftright({mask_col}, _bit) AS _rest",
            f"word * {_DAYS_PER_WORD} + _bit AS _day",
        )
        .selectExpr(
            *df.columns,
            "date_from_unix_date(_day) AS first_day",
            f"date_from_unix_date(_day + {run_length} - 1) AS last_day",
            f"shiftleft(_rest, _bit) = {mask_col} AS opens_word",
        )
    )
