"""The analyses, grouped by subject: sales, trends, customers, fulfilment,
reporting views, estimates and data quality."""
