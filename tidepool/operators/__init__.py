"""DataFrame operators: filters, changelog tables, joins, windows, lateness."""
