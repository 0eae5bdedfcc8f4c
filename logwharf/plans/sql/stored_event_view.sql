WITH app_log_lines AS (SELECT 0 AS line_id, parsed_message AS line FROM landing_rows WHERE parsed_message <> ''),
$app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT
    tarih,
    customerid,
    atr_duration,
    entered_wall AS atr_entertime,
    exited_wall AS atr_exittime,
    doc ->> '$.attributes.viewClass' AS atr_viewclass,
    atr_viewid,
    doc ->> '$.attributes.viewLabel' AS atr_viewlabel,
    doc ->> '$.attributes._viewDisplayName' AS atr_viewdisplayname,
    created_wall AS clientcreationdate,
    cs_duration,
    cs_sessionid,
    strftime(epoch_ms(started_ms), '%Y-%m-%d %H:%M:%S.%g') AS cs_startdatetime,
    strftime(epoch_ms(stopped_ms), '%Y-%m-%d %H:%M:%S.%g') AS cs_stopdatetime,
    eventid,
    eventname,
    eventdisplayname,
    platform AS dp_platform,
    app_version AS dp_appversionname,
    doc ->> '$.attributes.className' AS atr_classname,
    doc ->> '$.attributes.label' AS atr_label,
    doc ->> '$.attributes.componentId' AS atr_componentid,
    push_key,
    inapp_name,
    doc ->> '$.attributes.Message_string' AS message_string,
    strftime(epoch_ms(received_ms), '%Y-%m-%d %H:%M:%S.%g') AS receivedat,
    hour(coalesce(epoch_ms(started_ms), created_wall))::INTEGER AS cs_start_hour,
    rn::INTEGER AS rn
FROM copies
