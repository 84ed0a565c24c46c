-- Typed visit table: one row per distinct landed timesheet entry, feed position kept.
SELECT DISTINCT report_date, feed_seq AS visit_seq, timesheet_id AS visit_id, rep_name, shop_name, erp_code,
       timespent, landed_at
FROM visit_feed
