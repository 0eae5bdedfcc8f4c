"""Recover records that regular ingestion lost or skipped, and quarantine the records it rejects."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when

from logwharf.functions.times import timestamp_literal
from logwharf.operators.admission import (
    filter_accepted,
    validate_app_lines,
    validate_atm_messages,
    validate_dumped_records,
    rejected,
    prune_columns,
)
from logwharf.operators.all_text import to_landing_rows
from logwharf.operators.app_records import APP_FIELDS
from logwharf.operators.joins import join_summary, prefilter_by_batch_keys
from logwharf.plans.incremental import take_in_new_loads
from logwharf.plans.ingest import unfinished_loads
from logwharf.schemas import MESSAGE_KEY
from logwharf.sources.exports import (
    extract_app_id,
    filter_completed_exports,
    with_origin,
)
from logwharf.sources.gzip_lines import decompress_damaged_files
from logwharf.storage.files import cached, parked, materialize
from logwharf.storage.tables import Table
from logwharf.storage.warehouse import Warehouse

READMITTED = "readmitted"
_REPLAY_LOAD_PREFIX = "dump_replay_"
_ORIGIN_COLUMNS = ("source_id", "source_position")
_EVENT_ID_COLUMNS = ("customerid", "eventid")


def _list_replay_loads(table: Table) -> list[str]:
    return [
        load_id
        for load_id in table.partitions()
        if load_id.startswith(_REPLAY_LOAD_PREFIX)
    ]


def _exclude_replayed(table: Table, records: DataFrame) -> DataFrame:
    """Drop records that previous replays wrote to ``table`` and assign the next replay load ID to the rest."""
    previous_loads = _list_replay_loads(table)
    if previous_loads:
        replayed_keys = table.read(previous_loads).select(
            "source_id", col("source_position").cast("bigint")
        )
        records = join_summary(records, replayed_keys, _ORIGIN_COLUMNS, "left_anti")
    return records.withColumn(
        "load_id", lit(f"{_REPLAY_LOAD_PREFIX}{len(previous_loads)}")
    )


def replay_dumps(
    warehouse: Warehouse, dumps: DataFrame, ingest_time: datetime
) -> DataFrame:
    """Ingest the records that failed flushes saved to dump files, and return all records recovered so far.

    A record is skipped if its customer ID and event ID are both non-empty and the pair is already in the landing table.
    Records missing either ID are matched by dump file and position, so replays are idempotent.
    """
    landing = warehouse.landing
    quarantine = warehouse.quarantine
    id_columns = {name: col("members")[APP_FIELDS[name]] for name in _EVENT_ID_COLUMNS}
    landed_ids = (
        landing.read()
        .select(*_EVENT_ID_COLUMNS)
        .filter((col("customerid") != "") & (col("eventid") != ""))
    )
    validated_df = prune_columns(
        validate_dumped_records(
            dumps.withColumn("ingest_ts", timestamp_literal(ingest_time))
        )
    ).withColumns(id_columns)
    with cached(validated_df):
        existing_ids = prefilter_by_batch_keys(
            landed_ids, validated_df, _EVENT_ID_COLUMNS
        ).distinct()
        # Materialize instead of caching: the result depends on the landing table, which is about to change.
        new_records = materialize(
            join_summary(
                validated_df, existing_ids, _EVENT_ID_COLUMNS, "left_anti"
            ).drop(*_EVENT_ID_COLUMNS)
        )
    quarantine.replace_partitions(_exclude_replayed(quarantine, rejected(new_records)))
    landing.load(
        to_landing_rows(
            _exclude_replayed(landing, filter_accepted(new_records)), landing.columns
        )
    )
    return landing.read(_list_replay_loads(landing))


def readmit_lines(warehouse: Warehouse, event_time: datetime) -> None:
    """Reprocess export lines quarantined only for a bad timestamp, using ``event_time``, and refresh the tables.

    The lines stay in quarantine with the reason ``readmitted``. Each new load ID is derived from the original one, and
    the reason is updated only after loading, so a retry overwrites the output of an interrupted run.
    """
    quarantine = warehouse.quarantine
    is_eligible = (col("reason") == "bad_time") & col("source_id").startswith("appId=")
    candidate_ids = {
        load_id
        for (load_id,) in quarantine.read()
        .filter(is_eligible)
        .select("load_id")
        .distinct()
        .collect()
    }
    if load_ids := candidate_ids - unfinished_loads(warehouse):
        lines = quarantine.read(load_ids).filter(is_eligible)
        ingest_columns = {
            "line": col("raw"),
            "app_id": extract_app_id(col("source_id")),
            "ingest_ts": timestamp_literal(event_time),
            "load_id": concat(lit(f"{READMITTED}_"), "load_id"),
        }
        with parked(
            prune_columns(
                validate_app_lines(lines.withColumns(ingest_columns), lenient=True),
                "app_id",
                "load_id",
            )
        ) as validated_df:
            warehouse.landing.load(
                to_landing_rows(validated_df, warehouse.landing.columns)
            )
        updated_reason = when(is_eligible, READMITTED).otherwise(col("reason"))
        quarantine.rewrite(
            quarantine.read(load_ids).withColumn("reason", updated_reason)
        )
    take_in_new_loads(warehouse)


def salvage(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Recover the readable lines of damaged export files into ``salvaged_lines``, and return them.

    They are not written to the landing table, since a complete copy of the file may still be delivered.
    ``salvaged_files`` lists every damaged file with its recovered line count.
    """
    with cached(decompress_damaged_files(filter_completed_exports(files))) as lines:
        warehouse.save(
            "salvaged_files",
            lines.groupBy("file_path").agg(count("line_no").alias("n_rescued")),
        )
        recovered_df = lines.filter(col("line_no").isNotNull()).select(
            "file_path", "line_no", "line"
        )
        return warehouse.save("salvaged_lines", recovered_df)


def quarantine_lines(
    warehouse: Warehouse, lines: DataFrame, load_id: str, ingest_time: datetime
) -> DataFrame:
    """Write invalid export lines to the quarantine table as a single load, and return them.

    Raises ``RuntimeError`` if the accepted and quarantined counts do not sum to the number of lines read.
    """
    labelled_df = with_origin(lines).withColumns(
        {"ingest_ts": timestamp_literal(ingest_time), "load_id": lit(load_id)}
    )
    table = warehouse.quarantine
    validated_df = validate_app_lines(labelled_df, for_landing=False).select(
        *[
            when(col("reason").isNotNull(), col(name)).alias(name)
            for name in table.columns
        ]
    )
    with cached(validated_df):
        n_read, n_accepted = validated_df.agg(
            count("*"), count_if(col("reason").isNull())
        ).first()
        table.replace_partitions(rejected(validated_df), [load_id])
    quarantined_df = table.read([load_id])
    if n_accepted + (n_quarantined := quarantined_df.count()) != n_read:
        raise RuntimeError(
            f"{n_read} lines were read, but {n_accepted} accepted and {n_quarantined} quarantined"
        )
    return quarantined_df


def quarantine_messages(
    warehouse: Warehouse, messages: DataFrame, load_id: str, ingest_time: datetime
) -> DataFrame:
    """Quarantine the ATM messages that the consumer drops, and return all messages with validation issues.

    A message with malformed embedded JSON is reported as ``inner_not_json``, but it is not ``dropped``.
    """
    validated_df = validate_atm_messages(
        messages.withColumn("ingest_ts", timestamp_literal(ingest_time)),
        for_landing=False,
    )
    inner_json_error = when(
        col("message_text").isNotNull() & col("parsed_message").isNull(),
        "inner_not_json",
    )
    status_columns = {
        "dropped": col("reason").isNotNull(),
        "reason": coalesce("reason", inner_json_error),
    }
    flagged_df = validated_df.withColumns(status_columns)
    issues = materialize(
        rejected(flagged_df)
        .groupBy(
            *MESSAGE_KEY, *_ORIGIN_COLUMNS, "ingest_ts", "reason", "dropped", "raw"
        )
        .agg(count("*").alias("n_deliveries"))
    )
    warehouse.quarantine.replace_partitions(
        issues.filter("dropped").withColumn("load_id", lit(load_id)), [load_id]
    )
    return issues.select(*MESSAGE_KEY, "reason", "dropped", "n_deliveries", "raw")
