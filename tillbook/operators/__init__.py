"""DataFrame -> DataFrame operators over receipts and ledger rows."""
