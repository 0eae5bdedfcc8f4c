WITH RECURSIVE $app_lines,
uses AS (
    SELECT DISTINCT customerid, nullif(doc ->> '$.deviceProperty.deviceId', '') AS device
    FROM lines
    WHERE customerid <> ''
),
links AS (
    SELECT DISTINCT one.customerid AS a, other.customerid AS b FROM uses AS one JOIN uses AS other USING (device)
),
reached(customerid, origin) AS (
    SELECT customerid, customerid FROM uses
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customerid WHERE origin < b
),
members AS (SELECT customerid, min(origin) AS group_id FROM reached GROUP BY customerid),
sizes AS (
    SELECT group_id, count(DISTINCT customerid) AS group_size, count(DISTINCT device) AS n_devices
    FROM members
    JOIN uses USING (customerid)
    GROUP BY group_id
)
SELECT customerid, group_id, group_size, n_devices FROM members JOIN sizes USING (group_id)
