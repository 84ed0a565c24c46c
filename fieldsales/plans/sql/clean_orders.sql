-- One row per distinct landed order: stripped name, value parsed from the balance text.
WITH
{clean_inputs}
SELECT report_date, order_id, order_seq, sales_rep, customer_name, customer_name_raw, customer_code, order_value
FROM o
