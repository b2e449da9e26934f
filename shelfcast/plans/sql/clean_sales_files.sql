FROM ${accepted_sales_lines}
