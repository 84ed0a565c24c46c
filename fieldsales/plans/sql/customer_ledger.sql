-- Per day, roster rep and customer: visited, called and own-order sources merged.
WITH
{clean_inputs},
roster AS (
  SELECT report_date, sales_rep_final AS salesperson FROM m WHERE sales_rep_final IS NOT NULL
  UNION
  SELECT report_date, sales_rep FROM called WHERE sales_rep IS NOT NULL
),
vis AS (
  SELECT report_date, sales_rep_final AS salesperson, customer_name_final AS customer,
         arg_max_null(time_spent, visit_seq) AS time_spent
  FROM m WHERE sales_rep_final IS NOT NULL GROUP BY ALL
),
cal AS (
  SELECT DISTINCT report_date, sales_rep AS salesperson, customer_called AS customer
  FROM called WHERE sales_rep IS NOT NULL
),
ord AS (
  SELECT o.report_date, o.sales_rep AS salesperson, o.customer_name AS customer,
         list(o.order_id ORDER BY o.order_seq) AS order_ids
  FROM o JOIN roster r ON r.report_date = o.report_date AND r.salesperson = o.sales_rep
  WHERE o.customer_name <> '' GROUP BY ALL
),
keys AS (
  SELECT report_date, salesperson, customer FROM vis
  UNION SELECT report_date, salesperson, customer FROM cal
  UNION SELECT report_date, salesperson, customer FROM ord
)
SELECT k.report_date, k.salesperson, k.customer,
       CASE WHEN vis.customer IS NOT NULL AND cal.customer IS NOT NULL THEN 'Visited & Called'
            WHEN vis.customer IS NOT NULL THEN 'Visited'
            WHEN cal.customer IS NOT NULL THEN 'Called' ELSE 'No Visit' END AS visit_type,
       CASE WHEN vis.customer IS NOT NULL THEN vis.time_spent ELSE '' END AS time_spent,
       coalesce(ord.order_ids, []::BIGINT[]) AS order_ids
FROM keys k
LEFT JOIN vis USING (report_date, salesperson, customer)
LEFT JOIN cal USING (report_date, salesperson, customer)
LEFT JOIN ord USING (report_date, salesperson, customer)
