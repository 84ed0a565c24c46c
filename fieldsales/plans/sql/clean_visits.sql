-- One row per distinct timesheet entry: stripped shop name and code.
WITH
{clean_inputs}
SELECT report_date, visit_id, visit_seq, sales_rep, customer_name, erp_code, time_spent FROM v
