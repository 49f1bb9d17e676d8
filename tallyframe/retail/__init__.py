"""Retail reporting on invoice lines.

Two schemas are used throughout. *Lines* are raw rows with `invoice`, `quantity`, `price`,
`invoice_date`, `customer_id` and `country`. *Sales* are cleaned lines, with `total_amount` and
`invoice_day` added by `lines.prepare_sales`. Reports group by country unless `by` specifies another
column. Null grouping keys form their own group.
"""
