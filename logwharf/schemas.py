"""Event names, keys and table schemas shared across the library.

Three column names are Turkish because downstream reports rely on them: ``tarih`` is the event date,
``tarih_str`` is a copy of it stored in the data files, and ``adet`` is a count.
"""


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names in a DDL schema string. Column types must not contain commas."""
    return tuple(column.split()[0] for column in schema.split(","))


VIEW_STOP = "viewStop"
SESSION_STOP = "clientSessionStop"
INAPP_CLOSE = "inappMessageClose"
PUSH_TAP = "pushNotificationTapped"
BUTTON_CLICK = "buttonClick"
APP_CRASH = "appCrash"

# The _eventDisplayName values that are loaded into the structured table.
LOADED_EVENT_NAMES = (VIEW_STOP, SESSION_STOP, INAPP_CLOSE, PUSH_TAP, BUTTON_CLICK)

EVENT_KEY = ("tarih", "customerid", "eventid")
SESSION_KEY = ("customerid", "cs_sessionid")
MESSAGE_KEY = ("partition_no", "offset_no")

# Table schemas for steps 2, 3 and 4. Downstream readers depend on the column order.
STAGING_SCHEMA = "log_text string"
TEXT_COUNTS_SCHEMA = "log_text string, adet bigint, tarih string"
STRUCTURED_EVENTS_SCHEMA = """
    customerid string, atr_duration double, atr_entertime timestamp_ntz, atr_exittime timestamp_ntz,
    atr_viewclass string, atr_viewid string, atr_viewlabel string, atr_viewdisplayname string,
    clientcreationdate timestamp_ntz, cs_duration double, cs_sessionid string, cs_startdatetime string,
    cs_stopdatetime string, eventid string, eventname string, eventdisplayname string, dp_platform string,
    dp_appversionname string, atr_classname string, atr_label string, atr_componentid string,
    message_str string, enter_time string, exit_time string, duration double, enter_time_hour int,
    cs_start_hour int, tarih_str string, tarih string
"""
STRUCTURED_COLUMNS = column_names(STRUCTURED_EVENTS_SCHEMA)

# Columns of the parsed events view, excluding the trailing rn (the row number among an event's duplicates).
PARSED_COLUMNS = (
    "tarih",
    *STRUCTURED_COLUMNS[: STRUCTURED_COLUMNS.index("message_str")],
    "push_key",
    "inapp_name",
    "message_string",
    "receivedat",
    "cs_start_hour",
)

# Summary projection of a structured event: its identity, context and timing.
SUMMARY_COLUMNS = (
    *EVENT_KEY,
    "eventname",
    "eventdisplayname",
    "atr_viewid",
    "cs_sessionid",
    "message_str",
    "enter_time",
    "exit_time",
    "duration",
)

# source_id identifies an export file, dump file or topic partition; source_position is the record's position in it.
QUARANTINE_SCHEMA = """
    source_id string, source_position bigint, reason string, raw string, ingest_ts timestamp_ntz, load_id string
"""

# Initial schema of the landing table. Schema evolution adds a column for each new top-level key.
LANDING_SCHEMA = """
    source_id string, source_position string, app_id string, landed_file string, date string, hour string,
    minute string, timestamp string, timestamp_str string, at_timestamp_str string, parsed_message string,
    customerId string, eventId string, message string, load_id string
"""

EXPORT_LEDGER_SCHEMA = """
    file_path string, length bigint, status string, n_lines bigint, n_rejected bigint, n_landed bigint, load_id string
"""

# A state is a snapshot of an export file's full content. The counts cover only lines first seen in that snapshot.
EXPORT_STATES_SCHEMA = """
    file_path string, modified_at timestamp_ntz, length bigint, content_hash bigint, status string, n_lines bigint,
    n_rejected bigint, n_landed bigint, load_id string
"""

# Column that identifies each batch when a source emits several batches in one trigger.
BATCH_KEY = "batch_key"
