"""Reports on ledgers and reconciliation results."""
