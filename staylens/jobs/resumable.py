"""End-to-end load, from raw tables to views, that resumes from its last checkpoint."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.etl import (
    EtlOptions,
    OutputFiles,
    build_staging_loaders,
    write_files,
)
from staylens.operators.rows import union_all
from staylens.plans.market import Market
from staylens.sources.files import SharedPath
from staylens.warehouse.build import dimension_loads
from staylens.warehouse.catalog import Warehouse
from staylens.warehouse.facts import load_fact_listings
from staylens.warehouse.views import publish_views

log = logging.getLogger(__name__)

# The stages in order, with the tables that each one writes.
STAGE_TABLES = {
    "files": (),
    "staging": ("stg_listings", "stg_calendar", "stg_reviews"),
    "dimensions": ("dim_neighbourhood", "dim_property_type", "dim_investment_grade"),
    "fact": ("fact_listings",),
    "views": (),
}


class RunCheckpoint:
    """A run's progress, persisted as one marker file per started attempt and per completed stage.

    All required state is encoded in the file names, so a checkpoint cannot be partially written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def begin_attempt(self) -> int:
        """Record a new attempt and return its 1-based number."""
        attempt = 1 + max(
            (attempt_number for attempt_number, _ in self._events()), default=0
        )
        self.record(attempt, "begun")
        return attempt

    def record(self, attempt: int, event: str) -> None:
        """Record that an attempt has started, or has completed the stage named ``event``."""
        path = SharedPath(self._spark, f"{self._folder}/attempt-{attempt}-{event}")
        path.write_text(f"{datetime.now(timezone.utc).isoformat()}\n")

    def finished(self) -> dict[str, int]:
        """Map each completed stage to the attempt that completed it."""
        return {
            event: attempt for attempt, event in self._events() if event in STAGE_TABLES
        }

    def _events(self) -> list[tuple[int, str]]:
        names = SharedPath(self._spark, self._folder).names()
        matches = filter(
            None, (re.fullmatch(r"attempt-(\d+)-(\w+)", name) for name in names)
        )
        return [(int(match[1]), match[2]) for match in matches]


def run_resumable(
    market: Market,
    warehouse: Warehouse,
    run_id: str,
    options: EtlOptions = EtlOptions(),
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the stages that previous attempts with this ``run_id`` have not completed.

    A stage is checkpointed only after its last write; outputs without a checkpoint are treated as incomplete.
    Stages are idempotent, since they overwrite their outputs or insert only missing dimension members.
    ``on_step`` is called after each step and may raise to abort the attempt. Returns each
    table's row count and the attempt that completed it.
    """
    files = OutputFiles(f"{warehouse.location}/files")
    checkpoint = RunCheckpoint(market.spark, f"{warehouse.location}/progress/{run_id}")
    stages = {
        "files": lambda: {
            "files": partial(write_files, market.extracts, files, options)
        },
        "staging": lambda: build_staging_loaders(files, warehouse),
        "dimensions": lambda: {
            "schemas": warehouse.create,
            **dimension_loads(warehouse),
        },
        "fact": lambda: {"fact_listings": partial(load_fact_listings, warehouse)},
        "views": lambda: {"views": partial(publish_views, warehouse)},
    }
    completed_stages = checkpoint.finished()
    attempt = checkpoint.begin_attempt()
    for stage, build_steps in stages.items():
        if stage in completed_stages:
            log.info(
                "Skipping the %s stage, which attempt %s finished",
                stage,
                completed_stages[stage],
            )
            continue
        for step, action in build_steps().items():
            action()
            log.info("Attempt %s finished %s", attempt, step)
            if on_step:
                on_step(step)
        checkpoint.record(attempt, stage)
    if "views" in completed_stages:
        # Views exist only in the catalog, which may not persist across sessions.
        publish_views(warehouse)
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"{attempt_number} AS finished_in_attempt",
        )
        for stage, attempt_number in checkpoint.finished().items()
        for table in STAGE_TABLES[stage]
    )
