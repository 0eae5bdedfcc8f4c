"""Test reports and audits on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime, timedelta

import pytest

from logwharf.quality import atm_topic
from logwharf.reports import audience, navigation, screens, sessions
from logwharf.schemas import STRUCTURED_COLUMNS, STRUCTURED_EVENTS_SCHEMA
from logwharf.sources.archive import DATASETS
from tests.support import assert_same_rows, make_atm_message, collect_rows

FORM, CONFIRM, DONE = navigation.TRANSFER_STEPS
MONDAY, WEEK = date(2025, 1, 6), 7 * 86_400


def timestamp_at(seconds):
    return datetime(2025, 1, 6, 10) + timedelta(seconds=seconds)


def make_event(customer_id, session_id, seconds, event_name, **fields):
    values = {
        "customerid": customer_id,
        "cs_sessionid": session_id,
        "clientcreationdate": timestamp_at(seconds),
        **fields,
    }
    return [
        {**values, "eventdisplayname": event_name}.get(column)
        for column in STRUCTURED_COLUMNS
    ]


def make_visit(customer_id, session_id, seconds, screen):
    return make_event(
        customer_id,
        session_id,
        seconds,
        "viewStop",
        atr_entertime=timestamp_at(seconds),
        atr_viewid=screen,
    )


EVENTS = [
    make_event("a", "s1", 0, "pushNotificationTapped", message_str="offer"),
    *[make_visit("a", "s1", 60, FORM)] * 2,
    *(
        make_event("a", "s1", seconds, "buttonClick", atr_componentid="send")
        for seconds in (61, 62, 62.5, 64)
    ),
    make_visit("a", "s1", 70, CONFIRM),
    make_visit("a", "s1", 1870, DONE),
    make_event("a", None, WEEK, "pushNotificationTapped", message_str="offer"),
    make_visit("b", "s1", 1870, CONFIRM),
    make_visit("b", "s1", 3671, FORM),
]
EXPECTED_REPORTS = {
    sessions.summarise_sessions: [
        ("a", "s1", timestamp_at(0), timestamp_at(1870), 9, 4, 3, FORM, DONE, True),
        (
            "b",
            "s1",
            timestamp_at(1870),
            timestamp_at(3671),
            2,
            0,
            2,
            CONFIRM,
            FORM,
            False,
        ),
    ],
    sessions.cut_at_pauses: [
        ("a", 1, timestamp_at(0), timestamp_at(1870), 9, 1),
        ("a", 2, timestamp_at(WEEK), timestamp_at(WEEK), 1, 0),
        ("b", 1, timestamp_at(1870), timestamp_at(1870), 1, 1),
        ("b", 2, timestamp_at(3671), timestamp_at(3671), 1, 1),
    ],
    sessions.find_tap_bursts: [
        ("a", "s1", "send", timestamp_at(61), timestamp_at(62.5), 3)
    ],
    sessions.find_hourly_peaks: [(timestamp_at(0), 2, 2, timestamp_at(1870))],
    navigation.count_transitions: [
        (FORM, CONFIRM, 1, 1, 0.5),
        (FORM, None, 1, 1, 0.5),
        (CONFIRM, DONE, 1, 1, 0.5),
        (CONFIRM, FORM, 1, 1, 0.5),
        (DONE, None, 1, 1, 1.0),
    ],
    navigation.measure_funnel: [
        (1, FORM, 2, 2, 1.0),
        (2, CONFIRM, 1, 1, 0.5),
        (3, DONE, 1, 1, 0.5),
    ],
    screens.follow_push_taps: [("offer", 2, 1, 1, FORM)],
    audience.count_retention: [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 2, 1, 0.5)],
}

MESSAGE_WITHOUT_TIMESTAMP = json.dumps({"message": "door open"})
VALUES_BY_OFFSET = {
    0: make_atm_message(),
    1: make_atm_message(),
    2: MESSAGE_WITHOUT_TIMESTAMP,
    3: MESSAGE_WITHOUT_TIMESTAMP,
    4: make_atm_message(time="soon"),
}
MESSAGES = [
    (0, offset, timestamp_at(offset), VALUES_BY_OFFSET.get(offset))
    for offset in (0, 0, 1, 2, 3, 4, 5, 6, 8, 9, 13)
]
EXPECTED_AUDITS = {
    atm_topic.audit_offsets: [(0, 0, 13, 11, 10, 1, 2, 4, 3)],
    atm_topic.find_error_bursts: [(0, 5, 13, 5, timestamp_at(5))],
    atm_topic.count_sender_retries: [(None, 4, 2, 1, 1, 0.5)],
}


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_report(spark, report):
    assert_same_rows(
        collect_rows(report(spark.createDataFrame(EVENTS, STRUCTURED_EVENTS_SCHEMA))),
        EXPECTED_REPORTS[report],
    )


@pytest.mark.parametrize("audit", EXPECTED_AUDITS, ids=lambda audit: audit.__name__)
def test_audit(spark, audit):
    assert_same_rows(
        collect_rows(audit(spark.createDataFrame(MESSAGES, DATASETS["atm_messages"]))),
        EXPECTED_AUDITS[audit],
    )
