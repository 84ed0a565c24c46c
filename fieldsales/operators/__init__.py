"""DataFrame operators of the daily field-sales report."""
