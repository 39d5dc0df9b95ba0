"""Writing results: the cumulative ledger table and the CSV export."""
