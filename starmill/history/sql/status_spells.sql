-- Each stretch of time in which an order kept one cleaned status.
order_states AS (
    SELECT order_id, status, _ingestion_timestamp AS since FROM stg_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, since ORDER BY
        _pipeline_run_id DESC, customer_id DESC, order_date DESC, status DESC) = 1
),
spells AS (
    SELECT *, lead(since) OVER later AS ended, lead(status) OVER later AS next_status
    FROM (
        FROM order_states WINDOW earlier AS (PARTITION BY order_id ORDER BY since)
        QUALIFY row_number() OVER earlier = 1 OR status IS DISTINCT FROM lag(status) OVER earlier)
    WINDOW later AS (PARTITION BY order_id ORDER BY since)
)
