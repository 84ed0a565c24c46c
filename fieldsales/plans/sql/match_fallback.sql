-- Keyed match: code pairs, else name pairs, else one unmatched row per visit.
WITH
{clean_inputs}
SELECT report_date, visit_id, visit_seq, sales_rep_final, customer_name_final, time_spent, order_id,
       order_seq, order_value, match_kind
FROM m
