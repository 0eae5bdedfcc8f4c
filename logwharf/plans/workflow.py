"""Workflow after ingestion (step 1): stage payloads (2), count their occurrences (3), build structured events (4).

Each step overwrites its table from an upstream table, so a failed step can safely be rerun.
"""

import logging
import time
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logwharf.operators import events
from logwharf.sources.exports import filter_completed_exports
from logwharf.sources.gzip_lines import decompress_intact_files
from logwharf.storage.files import cached
from logwharf.storage.tables import Partition, Table
from logwharf.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = (2, 3, 4)
PARSED_EVENTS_VIEW = "parsed_events"
_STAGED_VIEW = "staged_texts"


def stage_landed_payloads(warehouse: Warehouse, landed: DataFrame) -> None:
    """Step 2: overwrite the staging table with the payloads of landed rows."""
    warehouse.staging.replace(events.select_staged_payloads(landed))


def stage_export_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Step 2 without a landing table: stage every line of the export files. Returns the skipped damaged files."""
    with cached(decompress_intact_files(filter_completed_exports(files))) as lines:
        warehouse.staging.replace(
            lines.filter(col("line_no").isNotNull()).select(
                col("line").alias("log_text")
            )
        )
        return warehouse.save(
            "unstaged_files", lines.filter("is_damaged").select("file_path")
        )


def count_staged_texts(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Step 3: overwrite the count table with each distinct record and its occurrence count."""
    warehouse.text_counts.replace(events.count_texts(staged_df))


def write_structured(
    table: Table, deduped_df: DataFrame, days: Collection[Partition]
) -> None:
    """Write deduplicated events, excluding covered stop events. Partitions in ``days`` that get no rows are cleared."""
    with cached(deduped_df) as cached_df:
        # Populate the cache eagerly. Otherwise its three consumers would each compute it on different executors.
        cached_df.select().write.format("noop").mode("append").save()
        table.replace_partitions(events.drop_covered_stops(cached_df), days)


def store_parsed_events_view(warehouse: Warehouse) -> str:
    """Create or replace the ``parsed_events`` view over staging in the warehouse database. Returns its full name."""
    view_name = f"{warehouse.database}.{PARSED_EVENTS_VIEW}"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {events.rank_duplicates_sql(warehouse.staging.name)}"
    )
    return view_name


def structure_staged_texts(
    warehouse: Warehouse, staged_df: DataFrame | None = None
) -> None:
    """Step 4: overwrite the structured table, and expose the ranked source events as the ``parsed_events`` view.

    The view is persistent when reading from the staging table. If ``staged_df`` is given, it can only be temporary.
    """
    if staged_df is None:
        staged_df = warehouse.staging.read()
        store_parsed_events_view(warehouse)
    else:
        staged_df.createOrReplaceTempView(_STAGED_VIEW)
        warehouse.spark.sql(
            events.rank_duplicates_sql(_STAGED_VIEW)
        ).createOrReplaceTempView(PARSED_EVENTS_VIEW)
    write_structured(
        warehouse.structured,
        events.to_deduplicated_structured(staged_df),
        warehouse.structured.partitions(),
    )


def create_parsed_events_view(staged_df: DataFrame) -> DataFrame:
    """Create or replace the temporary ``parsed_events`` view of all events, including duplicates, and return it."""
    events.parse_and_rank_duplicates(staged_df).createOrReplaceTempView(
        PARSED_EVENTS_VIEW
    )
    return staged_df.sparkSession.table(PARSED_EVENTS_VIEW)


def run_steps(
    warehouse: Warehouse,
    steps: Collection[int] = STEPS,
    landed: DataFrame | None = None,
) -> None:
    """Run the given steps in order, stopping on failure. Step 2 reads ``landed``, defaulting to the landing table."""
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(f"there is no step {min(unknown_steps)}: choose among {STEPS}")
    tasks = {
        2: lambda: stage_landed_payloads(
            warehouse, warehouse.landing.read() if landed is None else landed
        ),
        3: lambda: count_staged_texts(warehouse, warehouse.staging.read()),
        4: lambda: structure_staged_texts(warehouse),
    }
    warehouse.create_workflow_tables()
    for step in sorted(steps):
        start_time = time.monotonic()
        tasks[step]()
        log.info("step %d took %.1f s", step, time.monotonic() - start_time)


def run_with_ingest(
    warehouse: Warehouse, run_id: str, ingest_fn: Callable[[], object]
) -> None:
    """Call ``ingest_fn`` as step 1, then run steps 2 to 4.

    Reusing a ``run_id`` resumes an interrupted run at its first incomplete step. A completed run restarts from
    step 1, since new files may have arrived.
    """
    journal = warehouse.journal(f"runs/{run_id}")
    tasks = {1: ingest_fn} | {
        step: partial(run_steps, warehouse, [step]) for step in STEPS
    }
    n_completed_runs, n_completed_steps = divmod(len(journal.names()), len(tasks))
    for step in list(tasks)[n_completed_steps:]:
        tasks[step]()
        journal.write(f"{n_completed_runs:06d}-step-{step}")
