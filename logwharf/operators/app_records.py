"""Extract fields from JSON app records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring

from logwharf.functions.json_text import with_fields

# Maps column names to JSON paths for the fields that the library reads.
APP_FIELDS = {
    "customerid": "customerId",
    "eventid": "eventId",
    "eventname": "_eventName",
    "eventdisplayname": "_eventDisplayName",
    "clientcreationdate": "clientCreationDate",
    "receivedat": "receivedAt",
    "at_timestamp": "@timestamp",
    "atr_duration": "attributes.duration",
    "atr_entertime": "attributes.enterTime",
    "atr_exittime": "attributes.exitTime",
    "atr_viewclass": "attributes.viewClass",
    "atr_viewid": "attributes.viewId",
    "atr_viewlabel": "attributes.viewLabel",
    "atr_viewdisplayname": "attributes._viewDisplayName",
    "atr_classname": "attributes.className",
    "atr_label": "attributes.label",
    "atr_componentid": "attributes.componentId",
    "push_key": "attributes.dataroidEventKey_string",
    "inapp_name": "attributes._inappMessageName",
    "message_string": "attributes.Message_string",
    "cs_sessionid": "clientSession.sessionId",
    "cs_startdatetime": "clientSession.startDateTime",
    "cs_stopdatetime": "clientSession.stopDateTime",
    "cs_duration": "clientSession.duration",
    "dp_platform": "deviceProperty.platform",
    "dp_appversionname": "deviceProperty.appVersionName",
    "dp_deviceid": "deviceProperty.deviceId",
}


def with_app_fields(lines: DataFrame, *fields: str, text: str = "line") -> DataFrame:
    """Add ``is_record`` and the requested ``APP_FIELDS`` as strings. The parser skips all other fields."""
    return with_fields(lines, text, {name: APP_FIELDS[name] for name in fields})


def parse_app_records(lines: DataFrame, *fields: str, text: str = "line") -> DataFrame:
    """Extract the requested ``APP_FIELDS`` as strings, dropping lines that are not JSON objects."""
    return (
        with_app_fields(lines, *fields, text=text).filter("is_record").drop("is_record")
    )


def event_day(client_creation_date: Column | str) -> Column:
    """Return the first ten characters of the device time as the event day, without validating the date."""
    return substring(client_creation_date, 1, 10)
