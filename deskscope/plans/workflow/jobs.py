"""Ingest the raw export, build the clean table and marts, and train the models.

Each step reads the previous step's committed output and records that source version. Steps whose output was built
from the current input version are skipped, so an interrupted run resumes where it stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.functions.numeric import alias_columns
from deskscope.operators.core.reshape import union_all
from deskscope.operators.learning.evaluation import OVERALL
from deskscope.operators.learning.forests import TICKET_MODELS
from deskscope.plans.etl.processed import PROCESSED, publish_processed
from deskscope.plans.models.saved import load_scores, train_from_published
from deskscope.session import create_literal_df, ensure_parallelism
from deskscope.sources.csv_export import read_csv, write_csv
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table

logger = logging.getLogger(__name__)

RAW_EXPORT = "raw_export"
STEP_NAMES = {
    1: "land the raw export",
    2: "build the clean table and marts",
    3: "train the models",
}
ALL_STEPS = (1, 2, 3)
DATA_STEPS = (1, 2)


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. Downstream steps are not run."""


def _is_up_to_date(store: Store, name: str, source: str) -> bool:
    source_folder = store.current(source).folder
    version = store.find(name)
    return version is not None and version.notes.get("built_from") == source_folder


def _read_raw_export(store: Store) -> DataFrame:
    return read_csv(
        store.spark, store.current(RAW_EXPORT).path(RAW_EXPORT), "helpdesk_tickets"
    )


def _ingest_raw_export(store: Store, data_dir: str) -> None:
    if store.find(RAW_EXPORT) is None:
        raw_export = read_table(store.spark, data_dir, "helpdesk_tickets")
        with store.publishing(RAW_EXPORT) as version:
            write_csv(ensure_parallelism(raw_export), version.path(RAW_EXPORT))


def _build_processed_tables(store: Store, rerun: bool) -> None:
    if rerun or not _is_up_to_date(store, PROCESSED, source=RAW_EXPORT):
        publish_processed(
            _read_raw_export(store), store, built_from=store.current(RAW_EXPORT).folder
        )


def _train_stale_models(store: Store, rerun: bool) -> None:
    if stale_specs := [
        spec
        for spec in TICKET_MODELS
        if rerun or not _is_up_to_date(store, spec.name, source=PROCESSED)
    ]:
        train_from_published(store, stale_specs)


def _list_artifacts(store: Store) -> DataFrame:
    """List each stored artifact with its step number and row count. Models report their input row count."""
    tables = (
        [(RAW_EXPORT, 1, _read_raw_export(store))] if store.find(RAW_EXPORT) else []
    )
    if processed_version := store.find(PROCESSED):
        tables += [
            (name, 2, processed_version.read(name)) for name in processed_version.tables
        ]
    model_rows = [
        {
            "artifact": spec.name,
            "step_no": 3,
            "row_count": load_scores(store, spec)[OVERALL]["total_rows"],
        }
        for spec in TICKET_MODELS
        if store.find(spec.name)
    ]
    table_counts = [
        df.agg(
            *alias_columns(
                {
                    "artifact": F.lit(name),
                    "step_no": F.lit(step),
                    "row_count": row_count(),
                }
            )
        )
        for name, step, df in tables
    ]
    return union_all(
        [
            *table_counts,
            create_literal_df(
                store.spark,
                model_rows,
                "artifact string, step_no int, row_count bigint",
            ),
        ]
    )


def run_all_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: Sequence[int] = ALL_STEPS,
    rerun: bool = False,
) -> DataFrame:
    """Run the selected steps in order and list the stored artifacts.

    ``rerun`` rebuilds tables and models even if they are up to date. Ingested raw files are never overwritten.
    """
    if unknown_steps := set(steps) - set(STEP_NAMES):
        raise ValueError(
            f"There is no step {min(unknown_steps)}; the steps are {STEP_NAMES}"
        )
    store = Store(spark, output_dir)
    step_runners = {
        1: lambda: _ingest_raw_export(store, data_dir),
        2: lambda: _build_processed_tables(store, rerun),
        3: lambda: _train_stale_models(store, rerun),
    }
    for step in sorted(steps):
        logger.info("Step %d: %s", step, STEP_NAMES[step])
        try:
            step_runners[step]()
        except Exception as error:
            raise StepFailedError(
                f"Step {step} ({STEP_NAMES[step]}) failed: {error}"
            ) from error
    return _list_artifacts(store)
