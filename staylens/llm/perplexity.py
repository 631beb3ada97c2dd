"""Perplexity scoring with a hierarchical Pitman-Yor language model (Teh 2006) trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Each table adds a customer to a shared parent restaurant, whose base distribution is
uniform over the training vocabulary plus one unknown word. A Gibbs sweep resamples the seating for each
cell of the bigram grid, then the parent's seating for each slice, and finally the contexts' strength
parameter. A token's probability is its predictive probability averaged over the final sweeps.

Only per-word totals are stored, and every random draw is seeded independently. A task can therefore
reproduce the draws it needs, either for scoring or when retried after an executor failure.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staylens.llm.bigram_grid import (
    CELL_COLUMNS,
    BigramGrid,
    build_bigram_grid,
    pack_arrays,
    encode_pair_keys,
    unpack_arrays,
    unpack_pairs,
)
from staylens.llm.restaurants import (
    STRENGTH_GRID,
    sample_table_counts,
    strength_log_likelihood,
)
from staylens.llm.tasks import Rows, map_groups
from staylens.llm.words import find_in_sorted
from staylens.operators.rows import union_all
from staylens.session import default_settings
from staylens.sources.scratch import materialize, release

_PARENT_STRENGTH = 1.0
# Random stream ids, included in the seed to keep each kind of draw independent.
_RATES, _PARENT_WEIGHTS, _CELL_SEATS, _PARENT_SEATS, _SHARED = range(5)
_SPARK_CONF = {
    # Every step is materialized, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, since a single row can hold megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class PitmanYor:
    """Model and sampler settings. ``block_tokens`` is the number of tokens a task processes at once."""

    discount: float = 0.8
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    block_tokens: int = 1_500_000

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.burn_in < 0 or self.samples < 1:
            raise ValueError(f"Impossible settings: {self}")


class _SeatingCounts(NamedTuple):
    """Customer and table counts for each word in a slice, both in its own restaurant and in the parent."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray

    def of_repeated_words(self) -> _SeatingCounts:
        """Drop words that occur only once. They sort last and never appear in a repeated bigram."""
        n_repeated = np.count_nonzero(self.customers > 1)
        return _SeatingCounts(*(values[:n_repeated] for values in self))


@dataclass(frozen=True)
class _SweepState:
    """Global sampler state after a sweep. Together with the seating counts, it determines the next sweep's draws."""

    model: PitmanYor
    number: int
    strength: float
    parent_customers: int
    parent_tables: int
    base: float

    def random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, self.number, *stream_key])

    def parent_probability(self, table_weights: np.ndarray) -> np.ndarray:
        """Return each word's probability in the parent restaurant, given the total weight of its tables."""
        new_table_weight = (
            _PARENT_STRENGTH + self.model.discount * self.parent_tables
        ) * self.base
        return (table_weights + new_table_weight) / (
            _PARENT_STRENGTH + self.parent_customers
        )

    def reseat_parent(self, customers: np.ndarray, slice_id: int) -> np.ndarray:
        discount = self.model.discount
        rate = self.random(_SHARED).gamma(
            _PARENT_STRENGTH / discount + self.parent_tables
        )
        new_table_weights = np.full(len(customers), discount * rate * self.base)
        return sample_table_counts(
            customers, new_table_weights, discount, self.random(_PARENT_SEATS, slice_id)
        )


class _Cell:
    """A cell's training bigrams and the seating counts of its two slices, read from the first rows of its group."""

    def __init__(self, rows: Rows):
        self.contexts = self.words = self.counts = np.zeros(0, np.int64)
        self._seatings, self.postings = {}, iter(())
        for row in rows:
            self.context_slice = row["context_slice"]
            self.word_slice = row["word_slice"]
            if row.get("uses"):
                self.postings = chain([row], rows)
                break
            if row["pairs"]:
                self.contexts, self.words, self.counts = unpack_pairs(row["pairs"])
            else:
                self._seatings[row["sweep"], row["slice"]] = row["seating"]

    def seatings(self, sweep: _SweepState) -> list[_SeatingCounts]:
        """Return the context and word slices' seating counts, each ending in a zero for out-of-vocabulary words."""
        empty_seating = pack_arrays(*np.zeros((4, 1), int))
        slices = (self.context_slice, self.word_slice)
        return [
            _SeatingCounts(
                *unpack_arrays(
                    self._seatings.get((sweep.number, slice_id), empty_seating)
                )
            )
            for slice_id in slices
        ]

    def reseat(self, last: _SweepState | None) -> np.ndarray:
        """Sample each bigram's table count for the sweep after ``last``. Every bigram starts with one table."""
        tables = np.ones_like(self.counts)
        repeated = np.flatnonzero(self.counts > 1)
        if last:
            discount, (contexts, words) = last.model.discount, map(
                _SeatingCounts.of_repeated_words, self.seatings(last)
            )
            rates = last.random(_RATES, self.context_slice).gamma(
                last.strength / discount + contexts.tables
            )
            discounted_counts = words.parent_customers - discount * words.parent_tables
            parent_probs = last.parent_probability(
                last.random(_PARENT_WEIGHTS, self.word_slice).gamma(discounted_counts)
            )
            new_table_weights = (
                discount
                * rates[self.contexts[repeated]]
                * parent_probs[self.words[repeated]]
            )
            rng = last.random(_CELL_SEATS, self.context_slice, self.word_slice)
            tables[repeated] = sample_table_counts(
                self.counts[repeated], new_table_weights, discount, rng
            )
        return tables


def score_texts(docs: DataFrame, model: PitmanYor = PitmanYor()) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score the full text of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty
    text has only the end token. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), the log10 probabilities ``base_score`` (add-one smoothed unigrams)
    and ``score``, and the per-token ``perplexity``. Duplicate rows are each trained on and scored,
    regardless of id. With no training data, every token is the unknown word and both scores are 0.
    """
    with default_settings(docs.sparkSession, _SPARK_CONF):
        grid = build_bigram_grid(docs, model.block_tokens)
        sweeps, seating_dfs = [], []
        for _ in range(1 + model.burn_in + model.samples):
            seating_dfs.append(
                _run_gibbs_sweep(grid, model, *sweeps[-1:], *seating_dfs[-1:])
            )
            sweeps.append(_summarise_sweep(seating_dfs[-1], grid, model, len(sweeps)))
            if len(seating_dfs) > model.samples + 1:
                release(seating_dfs.pop(0))
        scores_df = materialize(
            _score_rows(grid, sweeps[-len(seating_dfs) :], union_all(seating_dfs))
        )
        release(grid.cells, *seating_dfs)

    log_smoothed_total = float(np.log10(grid.train_tokens + grid.train_words + 1))
    return grid.documents.join(scores_df, "row").select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(grid.train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_smoothed_total).alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _run_gibbs_sweep(
    grid: BigramGrid,
    model: PitmanYor,
    last: _SweepState | None = None,
    seating_df: DataFrame | None = None,
) -> DataFrame:
    """Run one Gibbs sweep and return a DataFrame with one row per slice."""
    cells_df = (
        union_all([grid.cells, _replicate_to_cells(seating_df, grid.slices)])
        if last
        else grid.cells
    )
    counts_df = map_groups(
        cells_df,
        CELL_COLUMNS,
        partial(_count_cell_tables, last=last),
        "slice int, tallies binary",
    )
    schema = "sweep int, slice int, seating binary, parent_customers long, parent_tables long, evidence array<double>"
    return materialize(
        map_groups(
            counts_df,
            ["slice"],
            partial(_sample_slice_seating, model=model, last=last),
            schema,
        )
    )


def _replicate_to_cells(seating_df: DataFrame, n_slices: int) -> DataFrame:
    """Replicate each slice's seating counts to every cell in its grid row and column."""
    cells_expr = f"""array_union(
        transform(sequence(0, {n_slices - 1}), other -> struct(slice AS context_slice, other AS word_slice)),
        transform(sequence(0, {n_slices - 1}), other -> struct(other AS context_slice, slice AS word_slice)))"""
    return seating_df.selectExpr("sweep", "slice", "seating", f"inline({cells_expr})")


def _count_cell_tables(
    rows: Rows, last: _SweepState | None
) -> Iterator[tuple[int, bytes]]:
    cell = _Cell(rows)
    tables = cell.reseat(last)
    empty = np.zeros(0, int)
    context_counts = [
        np.bincount(cell.contexts, weights).astype(np.int64)
        for weights in (cell.counts, tables)
    ]
    yield cell.context_slice, pack_arrays(*context_counts, empty)
    yield cell.word_slice, pack_arrays(
        empty, empty, np.bincount(cell.words, tables).astype(np.int64)
    )


def _sample_slice_seating(
    rows: Rows, model: PitmanYor, last: _SweepState | None
) -> Iterator[tuple]:
    totals = np.zeros((3, 1), np.int64)
    for row in rows:
        for i, counts in enumerate(unpack_arrays(row["tallies"])):
            if len(counts) >= totals.shape[1]:
                totals = np.pad(
                    totals, ((0, 0), (0, len(counts) + 1 - totals.shape[1]))
                )
            totals[i, : len(counts)] += counts
    customers, tables, parent_customers = totals
    parent_tables = (
        last.reseat_parent(parent_customers, row["slice"])
        if last
        else np.minimum(parent_customers, 1)
    )
    seating = pack_arrays(*totals, parent_tables)
    log_likelihood = strength_log_likelihood(customers, tables, model.discount)
    yield last.number + 1 if last else 0, row[
        "slice"
    ], seating, parent_customers.sum(), parent_tables.sum(), log_likelihood


def _summarise_sweep(
    seating_df: DataFrame, grid: BigramGrid, model: PitmanYor, sweep_number: int
) -> _SweepState:
    """Aggregate the parent's counts and sample the strength parameter conditioned on all restaurants."""
    sum_cols = [
        "parent_customers",
        "parent_tables",
        *(f"evidence[{i}]" for i in range(len(STRENGTH_GRID))),
    ]
    customers, tables, *log_likelihood = seating_df.selectExpr(
        *(f"ifnull(sum({name}), 0)" for name in sum_cols)
    ).first()
    noise = np.random.default_rng([model.seed, sweep_number, _SHARED, 1]).gumbel(
        size=len(STRENGTH_GRID)
    )
    return _SweepState(
        model,
        sweep_number,
        STRENGTH_GRID[np.argmax(log_likelihood + noise)],
        customers,
        tables,
        1 / (grid.train_words + 1),
    )


def _score_rows(
    grid: BigramGrid, sweeps: Sequence[_SweepState], seating_df: DataFrame
) -> DataFrame:
    """Co-locate each cell's model with its postings, score them, and sum the partial scores by chunk, then by row."""
    parts_df = materialize(grid.postings.select(*CELL_COLUMNS, "part").distinct())
    models_df = union_all(
        [grid.cells, _replicate_to_cells(seating_df, grid.slices)]
    ).join(parts_df, CELL_COLUMNS)
    input_df = union_all(
        [
            models_df,
            grid.postings.select(
                *CELL_COLUMNS, "part", "pairs", "uses", "chunk", "first_row"
            ),
        ]
    )
    schema = "chunk long, first_row long, counts binary, sums binary"
    cell_scores_df = map_groups(
        input_df,
        [*CELL_COLUMNS, "part"],
        partial(_score_cell, sweeps=sweeps),
        schema,
        order=["first_row"],
    )
    schema = "row long, n_tokens long, n_known long, log_counts double, score double"
    chunk_scores_df = map_groups(
        cell_scores_df, ["chunk"], _aggregate_chunk_scores, schema
    )
    return chunk_scores_df.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in chunk_scores_df.columns[1:])
    )


def _score_cell(rows: Rows, sweeps: Sequence[_SweepState]) -> Iterator[tuple]:
    cell, n_samples = _Cell(rows), len(sweeps) - 1
    # Predictive probability = discounted bigram probability + context backoff weight * parent probability.
    bigram_probs = np.zeros(len(cell.counts))
    backoff_weights = []
    parent_probs = []
    for prev_sweep, sweep in zip(sweeps, sweeps[1:]):
        discount, (contexts, words) = sweep.model.discount, cell.seatings(sweep)
        denominator = n_samples * (sweep.strength + contexts.customers)
        bigram_probs += (
            cell.counts - discount * cell.reseat(prev_sweep)
        ) / denominator[cell.contexts]
        backoff_weights.append(
            (sweep.strength + discount * contexts.tables) / denominator
        )
        parent_probs.append(
            sweep.parent_probability(
                words.parent_customers - discount * words.parent_tables
            )
        )
    # Context counts equal word counts: every token is the context of one other, with the end token acting as the start.
    train_keys = encode_pair_keys(cell.contexts, cell.words)
    word_counts = words.customers

    for posting in cell.postings:
        (context, word, _), (occurrences, row_offsets) = unpack_pairs(
            posting["pairs"]
        ), unpack_arrays(posting["uses"])
        probs = sum(
            backoff.take(context, mode="clip") * parent.take(word, mode="clip")
            for backoff, parent in zip(backoff_weights, parent_probs)
        )
        found, positions = find_in_sorted(train_keys, encode_pair_keys(context, word))
        probs[found] += bigram_probs[positions]
        train_counts = word_counts.take(word, mode="clip")
        n_tokens = np.bincount(row_offsets)
        distinct_offsets = n_tokens.nonzero()[0]
        n_known, log_counts, score = (
            np.bincount(row_offsets, values.repeat(occurrences))[distinct_offsets]
            for values in (
                train_counts > 0,
                np.log10(train_counts + 1),
                np.log10(probs),
            )
        )
        counts = pack_arrays(
            np.diff(distinct_offsets, prepend=0),
            n_tokens[distinct_offsets],
            n_known.astype(np.int64),
        )
        yield posting["chunk"], posting["first_row"], counts, np.array(
            [log_counts, score]
        ).tobytes()


def _aggregate_chunk_scores(replies: Rows) -> Iterator[tuple]:
    row_offsets, metrics = [], []
    for cell_result in replies:
        offset_deltas, *counts = unpack_arrays(cell_result["counts"])
        row_offsets.append(offset_deltas.cumsum())
        metrics.append(
            np.vstack([*counts, np.frombuffer(cell_result["sums"]).reshape(2, -1)])
        )
    n_tokens, n_known, log_counts, score = (
        np.bincount(np.concatenate(row_offsets), metric)
        for metric in np.hstack(metrics)
    )
    for row in n_tokens.nonzero()[0].tolist():
        yield cell_result["first_row"] + row, int(n_tokens[row]), int(
            n_known[row]
        ), log_counts[row], score[row]
