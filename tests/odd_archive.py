"""Generate a small archive consisting mostly of edge-case rows.

All content, including the corrupted text, is synthetic. Values are sampled from small pools to produce duplicate
keys, tied timestamps and exact boundary values.
"""

import gzip
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from logwharf.schemas import LOADED_EVENT_NAMES
from logwharf.sources.archive import DATASETS
from tests.support import make_app_record

ABSENT = object()
IDS = [
    "1",
    "1",
    "1",
    1,
    "2",
    "3",
    " 1",
    "",
    "a",
    "A",
    "ç",
    "\uffee",
    "😀",
    True,
    None,
    ABSENT,
]
SCREENS = [
    "home",
    "Home",
    "",
    "transfer_form",
    "transfer_confirm",
    "transfer_done",
    "ödeme",
]
# 02:30 on 9 March 2025 does not exist in New York (DST gap).
VALID_TIMES = [
    "2025-03-05T10:00:00.000Z",
    "2025-03-05T10:00:01.120Z",
    "2025-03-09T02:30:00.5Z",
    "2025-03-12 23:59:59",
]
EDGE_CASE_TIMES = [
    "2025-03-05T00:00:07.120+03:00",
    "2025-03-05T23:00:07-03:30",
    "2025-03-05T10:00:00.123999Z",
    "1969-12-31T23:59:59.9995Z",
    "2037-01-01T00:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-03-05T24:00:00Z",
    "2025-03-05T10:00Z",
    "2025-03-05",
    " 2025-03-05T10:00:00Z",
    "2025-03-05T10:00:00Z\n",
    "05/03/2025 10:00",
    "a=b%20*?[x",
    "it's\\ {çö}",
    "NULL",
    "null",
    " ",
    "",
    1741168800123,
    "1741168800123",
    -5,
    False,
    None,
    ABSENT,
]
EPOCHS = [
    1741168800000,
    1741168800001,
    "1741168800000",
    1741487400000,
    0,
    -1,
    10**15,
    10**22,
    1.5,
    "",
    None,
    ABSENT,
]
NUMBERS = [
    5,
    1200,
    2.5,
    -3,
    "7",
    "1e3",
    "+4",
    "12,5",
    "abc",
    "NaN",
    " 5",
    "",
    True,
    [1],
    None,
    ABSENT,
]
NON_RECORD_LINES = [
    "",
    " \t",
    "null",
    "42",
    '"ok"',
    "[1]",
    "[{}]",
    '{"a":',
    "{'a':1}",
    "{}{}",
    "{} x",
    "{},{}",
    "\u00a0",
]
NOISE = [
    1,
    "1",
    "",
    2.5,
    True,
    None,
    [],
    {},
    ["a", 1],
    {"kind": "cell", "deep": {"x": None}},
    ABSENT,
    ABSENT,
    ABSENT,
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _random_object(rng, pools):
    return {
        key: value
        for key, pool in pools.items()
        if (value := rng.choice(pool)) is not ABSENT
    }


def _weighted_pool(value):
    return [value] * 12 + ["text", 7, [value], None, ABSENT]


def _app_record(rng):
    times = VALID_TIMES * 12 + EDGE_CASE_TIMES
    attributes = {
        "viewId": [*SCREENS[:3], None, ABSENT],
        "enterTime": times,
        "exitTime": times,
        "duration": NUMBERS,
        "label": ['say "hi"\n', "ş" * 3000, {"a": 1}, ABSENT],
        "dataroidEventKey_string": ["push", ABSENT],
        "_inappMessageName": ["offer", ABSENT],
        "Message_string": ["text", ABSENT],
    }
    session = {
        "sessionId": ["s1", "s1", "", None],
        "startDateTime": EPOCHS,
        "stopDateTime": EPOCHS,
        "duration": NUMBERS,
    }
    device = {
        "platform": ["ios", "", None],
        "appVersionName": ["5.9", "5.10", 5, ABSENT],
        "deviceId": [f"d{rng.randrange(2000)}", "", None, ABSENT],
    }
    pools = {
        "customerId": IDS,
        "eventId": [f"e{rng.randrange(12)}"] * 6 + [7, "7", "", None, ABSENT],
        "_eventName": ["name", ABSENT],
        "_eventDisplayName": [
            *LOADED_EVENT_NAMES * 3,
            "appCrash",
            " VIEWSTOP ",
            "buttonClic\u212a",
            "",
            None,
            ABSENT,
        ],
        "clientCreationDate": times,
        "@timestamp": [ABSENT] * 200 + times,
        "receivedAt": EPOCHS,
        "attributes": _weighted_pool(_random_object(rng, attributes)),
        "clientSession": _weighted_pool(_random_object(rng, session)),
        "deviceProperty": _weighted_pool(_random_object(rng, device)),
        "network": NOISE,
        "retryCount": NOISE,
        rng.choice(
            [
                "CUSTOMERID",
                "Network",
                "date",
                "parsed_message",
                "a b`c.d",
                "",
                "ü",
                "line_id",
            ]
        ): NOISE,
    }
    return _random_object(rng, pools)


def _to_json(rng, value):
    return json.dumps(
        value,
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([(",", ":"), (", ", " : ")]),
    )


def _app_line(rng):
    return (
        rng.choice([*NON_RECORD_LINES, "{}", " {} "])
        if rng.random() < 0.1
        else _to_json(rng, _app_record(rng))
    )


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _app_log_lines(rng):
    days = [date(2025, 3, day) for day in (5, 10, 10, 12)]
    lines = _with_duplicates(rng, [_app_line(rng) for _ in range(900)])
    rows = [
        (
            rng.choice(["RETAIL01", "TRADE02"]),
            rng.choice(days),
            rng.choice(["a.gz", "b c.gz"]),
            line,
        )
        for line in lines
    ]
    # Add views that match a session stop, a view deduplicated in favor of an earlier copy, and keys containing a null.
    for session_id in ("covered", "uncovered", None):
        shared_fields = {
            "clientSession": {"sessionId": session_id, "duration": 9},
            "created": VALID_TIMES[0],
        }
        rows += [
            (
                "RETAIL01",
                days[0],
                "a.gz",
                make_app_record(f"{session_id}-{name}", name, **shared_fields),
            )
            for name in LOADED_EVENT_NAMES
        ]
    earlier_duplicate = make_app_record(
        "uncovered-viewStop", "buttonClick", VALID_TIMES[0], receivedAt=1
    )
    rows.append(("RETAIL01", days[-1], "a.gz", earlier_duplicate))
    line_indices = {
        "x.gz": [0, 0, 1],
        "copy.gz": [1, 0, 0],
        "other-counts.gz": [0, 1, 1],
    }
    rows += [
        ("TRADE02", day, name, lines[i])
        for day in days[2:]
        for name in line_indices
        for i in line_indices[name]
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=-3)]


def _app_log_files(rng):
    def generate_content(newline="\n"):
        return "".join(_app_line(rng) + newline for _ in range(40)).encode()

    valid_gzip = gzip.compress(generate_content())
    contents = {
        "whole.gz": valid_gzip,
        "copy of whole.gz": valid_gzip,
        "crlf.gz": gzip.compress(generate_content("\r\n")),
        "members.gz": gzip.compress(generate_content() + b'{"split":"\xc3')
        + gzip.compress(b'\xa7"}\n{"last":"unfinished"}'),
        "blank-lines.gz": gzip.compress(b"\n\na\rb\n"),
        "no-bytes.gz": b"",
        "no-lines.gz": gzip.compress(b""),
        "cut.gz": valid_gzip[: len(valid_gzip) // 2],
        "cut-trailer.gz": valid_gzip[:-3],
        "cut-second-member.gz": valid_gzip + valid_gzip[:900],
        "plain.gz": generate_content(),
        "bad-utf8.gz": gzip.compress(
            generate_content() + b"\xff\xfe\n" + generate_content()
        ),
        "upload.gz.tmp": valid_gzip,
        "export.done": b"",
    }
    folders = [
        "appId=RETAIL01/year=2025/month=03/day=17",
        "appId=A_B/year=2025/month=03/day=19",
    ]
    folders.append("appId=RETAIL01/year=2025/month=03/day=20")
    return [
        (f"{folder}/{name}", datetime(2025, 3, 20), content)
        for folder in folders
        for name, content in contents.items()
    ]


def _app_log_uploads(rng):
    """Generate snapshots of a few files that grow or are rewritten, truncated or duplicated, with tied timestamps."""
    lines = [_app_line(rng) for _ in range(30)]
    snapshots = []
    for name in rng.choices(
        ["whole.gz", "cut.gz", "new.gz", "other.gz", "new.gz.tmp"], k=40
    ):
        content = gzip.compress(
            "".join(
                f"{line}\n" for line in rng.choices(lines, k=rng.randrange(25))
            ).encode()
        )
        path = f"appId=RETAIL01/year=2025/month=03/day=17/{name}"
        snapshots.append(
            (
                path,
                datetime(2025, 3, rng.randrange(18, 23)),
                content[: rng.choice([None, None, 0, -9])],
            )
        )
    return _with_duplicates(rng, snapshots)


def _atm_value(rng):
    event_time = datetime(2025, 3, 9, 1, 56) + timedelta(
        minutes=rng.randrange(12), milliseconds=rng.choice([0, 0, 1])
    )
    times = [event_time.isoformat()] * 100 + EDGE_CASE_TIMES
    transaction = {
        "id": [f"t{rng.randrange(60)}"] * 8 + ["", 5, None],
        "timestamp": times,
        "type": ["withdrawal", ABSENT],
        "status": ["requested"] * 3
        + ["approved", "declined", "failed", "reversed", "Failed", None],
        "amount": [*NUMBERS, "2.675", -0.005, "1e16", 9999999999999999, "1e-400"],
        "currency": ["TRY", 949],
    }
    payload_pools = {
        "terminal": _weighted_pool(
            _random_object(rng, {"id": IDS, "region": ["R1", "", None]})
        ),
        "transaction": _weighted_pool(_random_object(rng, transaction)),
        "health": [
            {"cassettes": [{"notes": 5}, [], {}, [[[[[[{"deep": [True, None]}]]]]]]]},
            *NOISE,
        ],
    }
    pools = {
        "message": [_to_json(rng, _random_object(rng, payload_pools))] * 60
        + [*NON_RECORD_LINES, "{}", "door 3 open", {"a": 1}, 1.5, ABSENT],
        "@timestamp": [ABSENT] * 100 + times,
        "host": _weighted_pool(
            _random_object(rng, {"name": [f"h{rng.randrange(30)}", "", None]})
        ),
        "level": ["INFO", 3, None, ABSENT],
        "agentBuild": [412, ABSENT],
        "tags": NOISE,
        rng.choice(
            ["LEVEL", "hour", "source_id", "_metadata", "count", "members"]
        ): NOISE,
    }
    return _to_json(rng, _random_object(rng, pools))


def _atm_messages(rng):
    rows = []
    for partition, offset in enumerate([0, 65_400, 2**40]):
        is_malformed = False
        for _ in range(180):
            offset += rng.choice([1] * 30 + [2, 5, 70_000])
            is_malformed = rng.random() < (0.8 if is_malformed else 0.04)
            arrival_time = datetime(2025, 3, 21, 20) + timedelta(
                minutes=10 * rng.randrange(38)
            )
            value = (
                rng.choice([None, *NON_RECORD_LINES])
                if is_malformed
                else _atm_value(rng)
            )
            rows.append((partition, offset, arrival_time, value))
    resent_rows = [
        (3, offset, *row[2:]) for offset, row in enumerate(rng.choices(rows, k=40))
    ]
    return _with_duplicates(rng, rows + resent_rows)


def _landing_rows(rng):
    files = [
        "data/date=2025-03-20/hour=22/minute=01/a.parquet",
        "data/A.parquet",
        "data/a.parquet",
        "_x y%",
        "",
    ]
    times = [
        "2025-03-20 22:01:00",
        "2025-03-20 03:59:59",
        "9999-99-99 99:99:99",
        "2025-03-20 22:01:00\n",
        "",
        None,
    ]
    pools = [
        files,
        times,
        times,
        ["1", "a", "", None],
        ["e1", "e2", "7", "", None],
        [None],
    ]
    rows = [
        (*map(rng.choice, pools), rng.choice([_app_line(rng)] * 6 + ["", None]))
        for _ in range(200)
    ]
    rows = _with_duplicates(rng, rows)
    return rows + [
        ("flushed again.parquet", *row) for file, *row in rows if file == files[0]
    ]


def _generate_buffer_dumps(rng):
    def make_record():
        return _app_record(rng) | _random_object(
            rng, {"timestamp": VALID_TIMES * 8 + EDGE_CASE_TIMES}
        )

    dumps = [
        _to_json(
            rng,
            _with_duplicates(
                rng, [make_record() for _ in range(30)] + [None, 3, [make_record()]]
            ),
        )
        for _ in range(3)
    ]
    contents = [
        *dumps,
        dumps[0],
        dumps[1][:-9],
        dumps[2] + "[]",
        _to_json(rng, make_record()),
        "[]",
        *NON_RECORD_LINES,
    ]
    return [(f"dump {i}.json", content) for i, content in enumerate(contents)]


def _generate_screen_event(rng):
    days = [
        (2025, 1, 1),
        (2025, 1, 5),
        (2025, 1, 6),
        (2025, 2, 2),
        (2025, 2, 17),
        (2025, 2, 24),
        (2026, 1, 1),
    ]
    base_time = rng.choice(
        [datetime(*day) for day in days]
        + [datetime(2025, 3, 9, 2), datetime(1970, 1, 1)]
    )
    event_time = base_time + timedelta(
        seconds=rng.choice(
            [-1, 0, 0, 1, 2, 3.001, 60, 61, 600, 2400, 2400.001, 4200.002]
        )
    )
    enter_time = event_time - timedelta(seconds=rng.choice([0, 0, 1, 60, 10**9]))
    pools = {
        "customerid": ["1"] * 12 + ["2", "1 ", "", "ç", f"c{rng.randrange(40)}"],
        "cs_sessionid": ["s1"] * 4 + ["", None] + [f"s{rng.randrange(50)}"] * 4,
        "eventid": [f"e{rng.randrange(300)}"] * 6 + ["", None],
        "eventdisplayname": [
            *LOADED_EVENT_NAMES,
            "viewStop",
            "viewStop",
            "buttonClick",
            "buttonClick",
        ],
        "clientcreationdate": [event_time] * 9 + [None],
        "tarih": [event_time.date().isoformat()] * 20
        + ["", None, "unknown", "0000-00-00", "2025-1-1", "2025-02-30"],
        "atr_entertime": [enter_time] * 9 + [None],
        "atr_exittime": [
            enter_time + timedelta(seconds=seconds)
            for seconds in (-1, 0, 0, 1, 1, 59, 700, 10**6)
        ]
        + [None],
        "atr_viewid": [*SCREENS, None],
        "atr_componentid": ["ok"] * 12 + ["OK", "", "a", "b", "c", "d", None],
        "atr_label": ["Send", "send", "", None],
        "dp_platform": ["ios", "ios", "", None],
        "dp_appversionname": ["5.9", "5.10", "", None],
        "message_str": ["offer", "Offer", "offer ", "", None],
        "duration": [
            0.0,
            -1.0,
            0.5,
            100.0,
            100.0,
            70_000.0,
            3_600_000.0,
            3_600_000.5,
            1e300,
        ],
        "enter_time_hour": [0, 5, 23, 24, -1, None],
        "cs_start_hour": [0, 7, 23, 24, None],
    }
    values = _random_object(rng, pools)
    return tuple(values.get(name) for name in _get_arrow_schema("screen_events").names)


def _generate_ingest_runs(rng):
    date_args = [
        None,
        "",
        " ",
        "2025-03-10",
        "2025-3-10",
        "2025-02-29",
        "2025-03-10 ",
        "0999-01-01",
        "yesterday",
    ]
    run_args = [
        (app_id, date_arg)
        for app_id in ("RETAIL01", "retail01", "")
        for date_arg in date_args
    ]
    return [
        (run_id, *args, datetime(2025, 3, rng.choice([1, 11, 13])))
        for run_id, args in enumerate(run_args)
    ]


def _get_arrow_schema(name):
    columns = (column.split() for column in DATASETS[name].split(","))
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )


def generate_datasets(seed=1):
    """Return generated rows keyed by dataset name."""
    rng = random.Random(seed)
    return {
        "app_log_lines": _app_log_lines(rng),
        "app_log_files": _app_log_files(rng),
        "atm_messages": _atm_messages(rng),
        "landing_rows": _landing_rows(rng),
        "buffer_dumps": _generate_buffer_dumps(rng),
        "screen_events": _with_duplicates(
            rng, [_generate_screen_event(rng) for _ in range(2500)]
        ),
        "ingest_runs": _generate_ingest_runs(rng),
        "app_log_uploads": _app_log_uploads(rng),
    }


def write(folder, rows_by_dataset):
    """Write an archive and return its path. Omitted datasets are written as empty tables."""
    for name in DATASETS:
        schema = _get_arrow_schema(name)
        rows = [dict(zip(schema.names, row)) for row in rows_by_dataset.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
