"""Reports over ledgers and the runnable jobs (one function per query)."""
