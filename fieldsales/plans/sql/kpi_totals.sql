-- Daily headline figures: per-rep summary figures summed over the day's roster.
WITH
{clean_inputs},
roster AS (
  SELECT DISTINCT report_date, sales_rep_final AS salesperson FROM m WHERE sales_rep_final IS NOT NULL
  UNION
  SELECT DISTINCT report_date, sales_rep FROM called WHERE sales_rep IS NOT NULL
),
vis AS (
  SELECT report_date, sales_rep_final AS salesperson, count(DISTINCT customer_name_final) AS n,
         sum(order_value) AS val
  FROM m WHERE sales_rep_final IS NOT NULL GROUP BY ALL
),
cal AS (
  SELECT report_date, sales_rep AS salesperson, count(DISTINCT customer_called) AS n, sum(order_value) AS val
  FROM called WHERE sales_rep IS NOT NULL GROUP BY ALL
),
per_rep AS (
  SELECT r.report_date, r.salesperson,
         coalesce(vis.n, 0)::BIGINT AS customers_visited,
         coalesce(vis.val, 0)::DECIMAL(28,2) AS order_value_from_visits,
         coalesce(cal.n, 0)::BIGINT AS customers_called,
         coalesce(cal.val, 0)::DECIMAL(28,2) AS order_value_from_calls
  FROM roster r
  LEFT JOIN vis USING (report_date, salesperson)
  LEFT JOIN cal USING (report_date, salesperson)
)
SELECT report_date,
       sum(customers_visited)::BIGINT AS customers_visited,
       sum(customers_called)::BIGINT AS customers_called,
       (sum(customers_visited) + sum(customers_called))::BIGINT AS total_customers,
       sum(order_value_from_visits)::DECIMAL(38,2) AS order_value_from_visits,
       sum(order_value_from_calls)::DECIMAL(38,2) AS order_value_from_calls,
       (sum(order_value_from_visits) + sum(order_value_from_calls))::DECIMAL(38,2) AS total_revenue
FROM per_rep
GROUP BY report_date
