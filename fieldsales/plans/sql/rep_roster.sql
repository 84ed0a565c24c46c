-- Each day's reps in code-point order.
WITH
{clean_inputs},
roster AS (
  SELECT report_date, sales_rep_final AS salesperson FROM m WHERE sales_rep_final IS NOT NULL
  UNION
  SELECT report_date, sales_rep FROM called WHERE sales_rep IS NOT NULL
)
SELECT report_date, salesperson,
       (row_number() OVER (PARTITION BY report_date ORDER BY salesperson))::INT AS rep_position
FROM roster
