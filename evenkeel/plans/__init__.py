"""End-to-end jobs that read stores, apply operators, write tables or reports and log to the ledger."""
