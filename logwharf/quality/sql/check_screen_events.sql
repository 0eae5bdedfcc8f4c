WITH verdicts AS (
    SELECT
        count(*) OVER (PARTITION BY tarih, customerid, eventid) > 1 AS repeated_key,
        try_cast(regexp_extract(tarih, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL OR tarih < '0001' AS bad_day,
        customerid = '' OR customerid LIKE ' %' OR customerid LIKE '% ' AS bad_customer,
        coalesce(eventid, '') = '' AS no_event_id,
        duration < 0 AS negative_duration,
        coalesce(atr_exittime < atr_entertime, false) AS exit_before_enter
    FROM screen_events
)
SELECT "rule", count(*) AS n_rows, count(*) FILTER (is_broken) AS n_failed
FROM (UNPIVOT verdicts ON COLUMNS(*) INTO NAME "rule" VALUE is_broken)
GROUP BY ALL
