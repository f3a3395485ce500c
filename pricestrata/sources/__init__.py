"""Input readers and storage for tables, reports and intermediate results."""
