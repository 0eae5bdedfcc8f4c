WITH $atm_deliveries
SELECT
    envelope ->> '$.host.name' AS host_name,
    count(*) AS n_messages,
    count(*) - count(DISTINCT msg_value) AS n_retries,
    count(transaction_id) - count(DISTINCT msg_value) FILTER (transaction_id IS NOT NULL) AS n_transaction_retries,
    count(*) FILTER (stated_time IS NULL) - count(DISTINCT msg_value) FILTER (stated_time IS NULL) AS n_untimed_retries,
    n_retries / n_messages AS retry_share
FROM messages
WHERE is_accepted
GROUP BY host_name
