-- The export lines, from their fields to the structured events.
line_fields AS (
    SELECT *,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_record,
        doc ->> '$.customerId' AS customerid,
        doc ->> '$.eventId' AS eventid,
        doc ->> '$._eventName' AS eventname,
        doc ->> '$._eventDisplayName' AS eventdisplayname,
        doc ->> '$."@timestamp"' AS stamped,
        doc ->> '$.clientCreationDate' AS created,
        doc ->> '$.receivedAt' AS received,
        doc ->> '$.attributes.viewId' AS atr_viewid,
        doc ->> '$.attributes.enterTime' AS entered,
        doc ->> '$.attributes.exitTime' AS exited,
        doc ->> '$.attributes.duration' AS atr_length,
        doc ->> '$.attributes.dataroidEventKey_string' AS push_key,
        doc ->> '$.attributes._inappMessageName' AS inapp_name,
        doc ->> '$.clientSession.sessionId' AS cs_sessionid,
        doc ->> '$.clientSession.startDateTime' AS started,
        doc ->> '$.clientSession.stopDateTime' AS stopped,
        doc ->> '$.clientSession.duration' AS cs_length,
        doc ->> '$.deviceProperty.platform' AS platform,
        doc ->> '$.deviceProperty.appVersionName' AS app_version
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM app_log_lines)
),
line_values AS (
    SELECT *,
        left(created, 10) AS tarih,
        CASE WHEN regexp_full_match(COLUMNS('^(atr|cs)_length$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(COLUMNS('^(atr|cs)_length$') AS DOUBLE))
            THEN COLUMNS('^(atr|cs)_length$')::DOUBLE
        END AS "\1_duration",
        CASE WHEN regexp_full_match(COLUMNS('^(received|started|stopped)$'), '\d+')
                AND try_cast(COLUMNS('^(received|started|stopped)$') AS BIGINT) <= 253402300799999
            THEN COLUMNS('^(received|started|stopped)$')::BIGINT
        END AS "\1_ms",
        try_cast(regexp_extract(
            left(COLUMNS('^(created|entered|exited)$'), 23),
            '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?)Z?$', 1
        ) AS TIMESTAMP) AS "\1_wall",
        CASE WHEN regexp_full_match(COLUMNS('^(stamped|created)$'), '\d+')
                AND try_cast(COLUMNS('^(stamped|created)$') AS BIGINT) <= 253402300799999
            THEN epoch_ms(COLUMNS('^(stamped|created)$')::BIGINT)
            WHEN regexp_full_match(
                COLUMNS('^(stamped|created)$'),
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
            )
            THEN try_cast(regexp_extract(COLUMNS('^(stamped|created)$'), '^.{19}(\.\d{1,3})?') AS TIMESTAMP)
                - coalesce(try_cast(ltrim(regexp_extract(COLUMNS('^(stamped|created)$'), '[+-]\d\d:\d\d$'), '+')
                    AS INTERVAL), INTERVAL 0 HOURS)
        END AS "\1_instant"
    FROM line_fields
),
lines AS (
    SELECT *,
        CASE WHEN stamped IS NOT NULL THEN stamped_instant ELSE created_instant END AS stated_time,
        is_record AND (coalesce(stamped, created) IS NULL OR stated_time IS NOT NULL) AS is_accepted,
        coalesce(eventdisplayname IN (
            'viewStop', 'clientSessionStop', 'inappMessageClose', 'pushNotificationTapped', 'buttonClick'
        ), false) AS has_loaded_name
    FROM line_values
)
