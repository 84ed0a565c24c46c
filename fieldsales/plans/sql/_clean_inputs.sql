-- Cleaned orders (o) and visits (v) shared by the reference queries.
-- ws: the white space set stripped from names, codes and money text.
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
      || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
      || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200)
      || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s
),
o AS (
  SELECT report_date, id AS order_id, feed_seq AS order_seq, sales_rep,
         trim(coalesce(customer_name, ''), (SELECT s FROM ws)) AS customer_name,
         customer_name AS customer_name_raw, customer_code,
         coalesce(CASE WHEN regexp_full_match(trim(replace(balance, ',', ''), (SELECT s FROM ws)),
                                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN TRY_CAST(trim(replace(balance, ',', ''), (SELECT s FROM ws)) AS DECIMAL(18,2)) END,
                  0)::DECIMAL(18,2) AS order_value,
         channel, country_id, workflow_id
  FROM (SELECT DISTINCT report_date, id, feed_seq, sales_rep, customer_name, customer_code, balance,
                        channel, country_id, workflow_id FROM order_feed)
),
v AS (
  SELECT report_date, timesheet_id AS visit_id, feed_seq AS visit_seq, rep_name AS sales_rep,
         trim(coalesce(shop_name, ''), (SELECT s FROM ws)) AS customer_name,
         trim(coalesce(erp_code, ''), (SELECT s FROM ws)) AS erp_code, timespent AS time_spent
  FROM (SELECT DISTINCT report_date, timesheet_id, feed_seq, rep_name, shop_name, erp_code, timespent
        FROM visit_feed)
),
-- keyed match: code first, name only for visits without a code match
by_code AS (
  SELECT v.*, o.order_id, o.order_seq, o.order_value, o.sales_rep AS sales_rep_order, 'code' AS match_kind
  FROM v JOIN o ON v.report_date = o.report_date AND v.erp_code = o.customer_code
  WHERE v.erp_code <> ''
),
by_name AS (
  SELECT v.*, o.order_id, o.order_seq, o.order_value, o.sales_rep AS sales_rep_order, 'name' AS match_kind
  FROM v JOIN o ON v.report_date = o.report_date AND v.customer_name = o.customer_name
  WHERE v.customer_name <> ''
    AND NOT EXISTS (SELECT 1 FROM by_code c WHERE c.report_date = v.report_date AND c.visit_id = v.visit_id)
),
matched_all AS (
  SELECT * FROM by_code
  UNION ALL SELECT * FROM by_name
  UNION ALL
  SELECT v.*, NULL::BIGINT, NULL::BIGINT, NULL::DECIMAL(18,2), NULL::VARCHAR, 'none'
  FROM v
  WHERE NOT EXISTS (SELECT 1 FROM by_code c WHERE c.report_date = v.report_date AND c.visit_id = v.visit_id)
    AND NOT EXISTS (SELECT 1 FROM by_name n WHERE n.report_date = v.report_date AND n.visit_id = v.visit_id)
),
m AS (
  SELECT report_date, visit_id, visit_seq, coalesce(sales_rep, sales_rep_order) AS sales_rep_final,
         customer_name AS customer_name_final, time_spent, order_id, order_seq, order_value, match_kind
  FROM matched_all
),
called AS (
  SELECT o.*, o.customer_name AS customer_called FROM o
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.report_date = o.report_date AND v.customer_name = o.customer_name)
)
