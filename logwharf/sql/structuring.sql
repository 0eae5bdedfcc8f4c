-- Step 4 on "staged", which are rows of "lines".
copies AS (
    SELECT *,
        row_number() OVER (PARTITION BY tarih, customerid, eventid ORDER BY received_ms NULLS LAST, line, line_id) AS rn
    FROM staged
    WHERE customerid IS NOT NULL AND has_loaded_name
),
kept AS (
    SELECT *, (
        SELECT count(*)
        FROM copies AS seen
        WHERE seen.rn = 1 AND seen.eventdisplayname = 'viewStop' AND own.eventdisplayname = 'clientSessionStop'
            AND seen.tarih = own.tarih AND seen.customerid = own.customerid
            AND seen.cs_sessionid = own.cs_sessionid AND seen.atr_viewid = own.atr_viewid
    ) AS n_views
    FROM copies AS own
    WHERE rn = 1
),
spans AS (
    SELECT *,
        CASE WHEN eventdisplayname = 'viewStop' THEN [entered_wall, exited_wall]
            WHEN eventdisplayname IN ('clientSessionStop', 'buttonClick')
                THEN [epoch_ms(started_ms), epoch_ms(stopped_ms)]
            ELSE repeat([coalesce(created_wall, epoch_ms(received_ms))], 2)
        END AS span
    FROM kept
    WHERE n_views = 0
),
structured AS (
    SELECT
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
        CASE eventdisplayname WHEN 'pushNotificationTapped' THEN push_key WHEN 'inappMessageClose' THEN inapp_name END
            AS message_str,
        strftime(span[1], '%Y-%m-%d %H:%M:%S.%g') AS enter_time,
        strftime(span[2], '%Y-%m-%d %H:%M:%S.%g') AS exit_time,
        coalesce(if(eventdisplayname = 'clientSessionStop', cs_duration, atr_duration), 0) AS duration,
        hour(span[1])::INTEGER AS enter_time_hour,
        hour(coalesce(epoch_ms(started_ms), created_wall))::INTEGER AS cs_start_hour,
        tarih AS tarih_str,
        tarih
    FROM spans
),
headlines AS (
    SELECT tarih, customerid, eventid, eventname, eventdisplayname, atr_viewid, cs_sessionid, message_str,
        enter_time, exit_time, duration
    FROM structured
)
