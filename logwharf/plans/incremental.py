"""Incrementally update the count and structured tables with each delivery, including late-arriving rows of any age."""

from abc import abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf import schemas
from logwharf.operators import events
from logwharf.operators.joins import join_summary
from logwharf.plans.ingest import unfinished_loads
from logwharf.storage.files import VersionedState, parked
from logwharf.storage.live_tables import LiveTable, is_large
from logwharf.storage.tables import Partition, Table
from logwharf.storage.warehouse import Warehouse

_REFRESH_PREFIX = "refresh_"


class PublishedTable(LiveTable):
    """A live table partitioned by day whose changed partitions can be published to a regular workflow table."""

    partition = "tarih"
    key: Sequence[str]

    @property
    @abstractmethod
    def plain(self) -> Table:
        """The target table to publish to."""

    def shown(self, merged_df: DataFrame) -> DataFrame:
        """Return the rows to publish from fully merged daily partitions."""
        return merged_df

    def publish(self) -> set[Partition]:
        """Rewrite and return the daily partitions changed by deliveries since the last call.

        Rows whose key appears in no delivery are preserved: they came from another source and may be the only copy.
        """
        if days := set(self._history.state["unpublished"]):
            target = self.plain
            # Materialize to avoid repeating the merge on each read. Single runs need no merge and are read in place.
            maybe_materialize = parked if self.with_several_runs(days) else nullcontext
            with maybe_materialize(
                self.read_merged(days).select(*target.columns)
            ) as merged_df:
                target_only_df = join_summary(
                    target.read(days),
                    merged_df.select(*self.key),
                    self.key,
                    "left_anti",
                )
                if days.isdisjoint(target.partitions()) or target_only_df.isEmpty():
                    target.replace_partitions(self.shown(merged_df))
                else:
                    target.rewrite(self.shown(merged_df).unionByName(target_only_df))
            self._history.update(unpublished=[])
        return days


class StructuredEvents(PublishedTable):
    """Live table of structured events, built from staged payloads.

    Deduplication and view/session stop matching never cross days, so each day is merged independently. Runs retain
    session stops covered by a view stop, because a later duplicate can replace the view stop and restore them.
    """

    name = "live_structured_events"
    stored = f"{schemas.STRUCTURED_EVENTS_SCHEMA}, received_ms bigint, log_text string"
    key = schemas.EVENT_KEY
    view = f"""
        WITH kept AS (
            SELECT {", ".join(schemas.STRUCTURED_COLUMNS)} FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY tarih, customerid, eventid ORDER BY received_ms NULLS LAST, log_text
                ) AS rn FROM runs
            ) WHERE rn = 1
        ), views AS (
            SELECT DISTINCT {", ".join(events.VIEW_MATCH_KEY)} FROM kept WHERE eventdisplayname = '{schemas.VIEW_STOP}'
        )
        SELECT * FROM kept WHERE eventdisplayname <> '{schemas.SESSION_STOP}'
        UNION ALL
        SELECT * FROM kept ANTI JOIN views ON {" AND ".join(f"kept.{name} = views.{name}" for name in events.VIEW_MATCH_KEY)}
        WHERE eventdisplayname = '{schemas.SESSION_STOP}'
    """

    @property
    def plain(self) -> Table:
        return self.warehouse.structured

    def condense(self, delivery: DataFrame) -> DataFrame:
        return events.to_deduplicated_structured(delivery, "received_ms", "log_text")

    def merge(self, runs: DataFrame) -> DataFrame:
        return events.first_received(runs)

    def shown(self, merged_df: DataFrame) -> DataFrame:
        return events.drop_covered_stops(merged_df)


class TextCounts(PublishedTable):
    """Live table of counts per log text, built from staged payloads. Repeated texts increment the existing count."""

    name = "live_text_counts"
    stored = schemas.TEXT_COUNTS_SCHEMA
    key = ("log_text",)
    view = (
        "SELECT log_text, sum(adet) AS adet, tarih FROM runs GROUP BY tarih, log_text"
    )

    @property
    def plain(self) -> Table:
        return self.warehouse.text_counts

    def condense(self, delivery: DataFrame) -> DataFrame:
        return events.count_texts(delivery)

    def merge(self, runs: DataFrame) -> DataFrame:
        return runs.groupBy("log_text", "tarih").agg(F.sum("adet").alias("adet"))


def take_in_new_loads(warehouse: Warehouse) -> set[Partition]:
    """Incrementally refresh the count and structured tables from the landing table, and return the rewritten days.

    Produces the same rows as steps 2 to 4 and preserves existing rows that have no source text in the landing table.
    Only unprocessed loads are read. They are journaled before processing, so an interrupted refresh is retried with
    exactly the same loads.
    """
    tables = [TextCounts(warehouse), StructuredEvents(warehouse)]
    if streaming_tables := [
        table.name
        for table in tables
        if not (table.last_delivery or _REFRESH_PREFIX).startswith(_REFRESH_PREFIX)
    ]:
        raise ValueError(
            f"a stream feeds {streaming_tables[0]}, so a refresh would count its lines again"
        )
    history = VersionedState(
        warehouse.journal("refreshes").folder, number=0, earlier=[], latest=[]
    )

    def apply_latest_loads() -> None:
        loads = history.state["latest"]
        delivery_id = f"{_REFRESH_PREFIX}{history.state['number']:09d}"
        if loads and any(table.last_delivery != delivery_id for table in tables):
            payloads = events.select_staged_payloads(warehouse.landing.read(loads))
            is_large_delivery = is_large(payloads)
            for table in tables:
                table.apply(payloads, delivery_id, large=is_large_delivery)

    apply_latest_loads()
    processed_loads = history.state["earlier"] + history.state["latest"]
    if new_loads := sorted(
        warehouse.landing.partitions().difference(
            unfinished_loads(warehouse), processed_loads
        )
    ):
        history.update(
            number=history.state["number"] + 1,
            earlier=processed_loads,
            latest=new_loads,
        )
        apply_latest_loads()
    return set().union(*(table.publish() for table in tables))
