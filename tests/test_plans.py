"""Test the query plan properties that the jobs rely on at scale."""

import re

import pytest

from logwharf.catalogue import QUERIES
from logwharf.operators import events
from logwharf.operators.joins import count_by, join_summary
from logwharf.session import apply_tuning
from logwharf.sources import archive


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_events_are_parsed_once_and_partially_deduplicated_before_shuffle(
    spark, archives, plan_of
):
    lines_df = archive.line_texts(spark, archives["odd"])
    deduplicated_df = events.to_structured(
        events.first_received(events.parse_events(lines_df))
    )
    plan = plan_of(deduplicated_df)
    assert sum("from_json" in operator for operator in plan.split("\n\n")) == 1
    assert re.findall(r"\+- (Exchange|WindowGroupLimit)", plan) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]
    assert "ReadSchema: struct<line:string>" in plan and "Python" not in plan
    assert "LeftAnti" in plan_of(events.drop_covered_stops(deduplicated_df))


def test_reading_one_day_uses_partition_pruning(warehouse, plan_of):
    assert re.search(
        r"PartitionFilters: .*tarih#\d+ = 2025-03-05",
        plan_of(warehouse.text_counts.read(["2025-03-05"])),
    )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, archives, plan_of):
    plan = plan_of(QUERIES["screen_transitions"](spark, archives["odd"]))
    assert "EqualTo(eventdisplayname,viewStop)" in plan and "atr_label" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "clicks_within_views",
        "push_follow_up",
        "peak_concurrent_sessions",
        "rolling_active_customers",
    ],
)
def test_time_range_queries_avoid_cartesian_and_non_equi_joins(
    spark, archives, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, archives["odd"]))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|Join condition: (?!None)", plan
    )


def test_summary_join_splits_skewed_partition(spark, plan_of):
    session = apply_tuning(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    skewed_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, null, id) AS key", "md5(string(id)) m"
    )
    joined_df = (
        join_summary(skewed_df, count_by(skewed_df, "key", "n"), ["key"])
        .groupBy("key", "m")
        .sum("n")
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)
