"""Live tables updated from the app export stream. Input batches hold the raw line in ``log_text``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from logwharf.functions.evaluation import with_pushdown_barrier
from logwharf.functions.times import instant, time_bucket_start
from logwharf.operators.app_records import parse_app_records
from logwharf.operators.events import first_received_agg, with_event_keys
from logwharf.schemas import EVENT_KEY, SESSION_STOP
from logwharf.storage.live_tables import LiveTable


class FirstReceivedEvents(LiveTable):
    """Events of any name, deduplicated to the record the server received first, with occurrence counts."""

    name = "first_received_events"
    stored = """
        customerid string, eventid string, received_ms bigint, log_text string, line_id bigint, eventdisplayname string,
        n_copies bigint, tarih string
    """
    partition = "tarih"
    view = """
        SELECT tarih, customerid, eventid, best.line_id, best.received_ms AS received_at, best.eventdisplayname,
            n_copies
        FROM (
            SELECT tarih, customerid, eventid, sum(n_copies) AS n_copies,
                min(struct(received_ms IS NULL, received_ms, log_text, line_id, eventdisplayname)) AS best
            FROM runs GROUP BY ALL
        )
    """

    def condense(self, batch_df: DataFrame) -> DataFrame:
        events = with_event_keys(batch_df).filter(col("customerid").isNotNull())
        return self.merge(events.withColumn("n_copies", lit(1)))

    def merge(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*EVENT_KEY)
            .agg(
                first_received_agg("eventdisplayname").alias("best"),
                F.sum("n_copies").alias("n_copies"),
            )
            .select(*EVENT_KEY, "best.*", "n_copies")
            .drop("never_received")
        )


class SessionTotals(LiveTable):
    """Totals per app session. Sessions are never finalized: events arriving after the stop event still count."""

    name = "session_totals"
    stored = """
        customerid string, cs_sessionid string, eventid string, atr_viewid string, first_event timestamp_ntz,
        last_event timestamp_ntz, is_closed boolean
    """
    view = """
        SELECT customerid, cs_sessionid AS session_id, count(DISTINCT eventid) AS n_events,
            count(DISTINCT atr_viewid) AS n_screens, min(first_event) AS first_event, max(last_event) AS last_event,
            any(is_closed) AS is_closed
        FROM runs GROUP BY ALL
    """

    def condense(self, batch_df: DataFrame) -> DataFrame:
        fields = (
            "customerid",
            "cs_sessionid",
            "eventid",
            "atr_viewid",
            "clientcreationdate",
            "eventdisplayname",
        )
        event_time = instant(col("clientcreationdate"))
        is_stop = col("eventdisplayname").eqNullSafe(SESSION_STOP)
        records = parse_app_records(batch_df, *fields, text="log_text").dropna(
            subset=["customerid", "cs_sessionid"]
        )
        return self.merge(
            records.withColumns(
                {
                    "first_event": event_time,
                    "last_event": event_time,
                    "is_closed": is_stop,
                }
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("customerid", "cs_sessionid", "eventid", "atr_viewid").agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            bool_or("is_closed").alias("is_closed"),
        )


class MinuteVolumes(LiveTable):
    """Total and late record counts per app and event minute. A record is late if delivered on a later day."""

    name = "minute_volumes"
    stored = (
        "app_id string, event_minute timestamp_ntz, n_records bigint, n_late bigint"
    )
    view = "SELECT app_id, event_minute, sum(n_records) AS n_records, sum(n_late) AS n_late FROM runs GROUP BY ALL"

    def condense(self, batch_df: DataFrame) -> DataFrame:
        event_time = col("time")
        return (
            parse_app_records(
                batch_df, "at_timestamp", "clientcreationdate", text="log_text"
            )
            .withColumn(
                "time",
                with_pushdown_barrier(
                    instant(coalesce("at_timestamp", "clientcreationdate"))
                ),
            )
            .filter(event_time.isNotNull())
            .groupBy(
                "app_id",
                time_bucket_start(event_time, timedelta(minutes=1)).alias(
                    "event_minute"
                ),
            )
            .agg(
                count("*").alias("n_records"),
                count_if(col("folder_day") > event_time.cast("date")).alias("n_late"),
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_records", "n_late")]
        return df.groupBy("app_id", "event_minute").agg(*sums)
