"""tillbook: grocery e-receipts (nested JSON and flat CSV) turned into one
categorised purchase ledger with Spark DataFrames and Structured Streaming.

Modules:

* ``tillbook.functions``  column expressions (numbers, dates, costs, pack sizes)
* ``tillbook.sources``    table loading, delivery selection, landing-file parsing,
                          the keyword dictionary
* ``tillbook.operators``  receipt-body unnesting, discount pairing,
                          classification, ledger building
* ``tillbook.sinks``      the cumulative ledger table and the CSV export
* ``tillbook.plans``      reports and the runnable jobs, one per query
* ``tillbook.streaming``  incremental (micro-batch) ingestion and monitors
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
