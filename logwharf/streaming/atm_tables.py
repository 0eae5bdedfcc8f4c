"""Live tables updated from the ATM topic. Results depend on transaction time, never on arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logwharf.operators.envelopes import (
    FAILURES,
    REQUESTED,
    RESULTS,
    parse_inner_records,
)
from logwharf.storage.live_tables import LiveTable


class _DistinctRowsTable(LiveTable):
    """A live table that deduplicates on merge, since a message may be redelivered in a later batch."""

    def merge(self, df: DataFrame) -> DataFrame:
        return df.distinct()


class LatestStatus(_DistinctRowsTable):
    """The latest status of each transaction. A message without a parseable timestamp is treated as the oldest."""

    name = "atm_latest_status"
    stored = """
        partition_no bigint, offset_no bigint, transaction_id string, status string, terminal_id string,
        transaction_time timestamp_ntz
    """
    view = """
        SELECT transaction_id, latest.status, latest.terminal_id, latest.transaction_time AS status_time, n_messages
        FROM (
            SELECT transaction_id, count(DISTINCT partition_no, offset_no) AS n_messages,
                max(struct(transaction_time, partition_no, offset_no, status, terminal_id)) AS latest
            FROM runs GROUP BY ALL
        )
    """

    def condense(self, batch_df: DataFrame) -> DataFrame:
        messages = parse_inner_records(
            batch_df, "transaction_id", "status", "terminal_id"
        )
        return messages.filter(col("transaction_id").isNotNull()).distinct()


class UnansweredRequests(_DistinctRowsTable):
    """Requests with no result within two minutes. A late-arriving result timestamped in that window removes the row."""

    name = "atm_unanswered_requests"
    stored = "transaction_id string, transaction_time timestamp_ntz, is_request boolean"
    view = """
        SELECT transaction_id, requested_at,
            min(transaction_time) FILTER (WHERE NOT is_request AND transaction_time >= requested_at) AS result_at
        FROM runs JOIN (
            SELECT transaction_id AS requested, min(transaction_time) AS requested_at
            FROM runs WHERE is_request GROUP BY ALL
        ) ON transaction_id <=> requested
        GROUP BY transaction_id, requested_at
        HAVING result_at IS NULL OR result_at > requested_at + INTERVAL 2 MINUTES
    """

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return (
            parse_inner_records(batch_df, "transaction_id", "status")
            .filter(col("status").isin(REQUESTED, *RESULTS))
            .select(
                "transaction_id",
                "transaction_time",
                (col("status") == REQUESTED).alias("is_request"),
            )
            .dropna()
            .distinct()
        )


class FailureRates(_DistinctRowsTable):
    """The fraction of declined and failed results per region, over 15-minute windows sliding every 5 minutes."""

    name = "atm_failure_rates"
    stored = "partition_no bigint, offset_no bigint, region string, status string, transaction_time timestamp_ntz"
    view = f"""
        SELECT window.start AS period_start, region, count(*) AS n_results, count_if(status IN {FAILURES}) AS n_failed,
            count_if(status IN {FAILURES}) / count(*) AS failure_rate
        FROM (SELECT DISTINCT * FROM runs)
        GROUP BY window(transaction_time, '15 minutes', '5 minutes'), region
    """

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return (
            parse_inner_records(batch_df, "region", "status")
            .filter(col("status").isin(*RESULTS))
            .distinct()
        )
