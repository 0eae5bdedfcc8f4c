WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT
    line_id,
    tarih,
    customerid,
    eventid,
    eventdisplayname,
    created_wall AS clientcreationdate,
    hour(coalesce(epoch_ms(started_ms), created_wall))::INTEGER AS cs_start_hour,
    push_key,
    inapp_name,
    doc ->> '$.attributes.Message_string' AS message_string,
    strftime(epoch_ms(received_ms), '%Y-%m-%d %H:%M:%S.%g') AS receivedat,
    rn::INTEGER AS rn
FROM copies
