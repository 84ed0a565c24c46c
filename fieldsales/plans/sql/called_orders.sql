-- Orders whose stripped name no visit of the day carries.
WITH
{clean_inputs}
SELECT report_date, order_id, order_seq, sales_rep, customer_called, customer_code, order_value FROM called
