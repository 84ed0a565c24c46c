-- Typed order table: one row per distinct landed order record, feed position kept.
SELECT DISTINCT report_date, feed_seq AS order_seq, id AS order_id, sales_rep, customer_name, customer_code,
       balance, total_value, amount_paid, stage, entry_time, landed_at, country_id, workflow_id
FROM order_feed
