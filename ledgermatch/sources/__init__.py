"""Storage I/O for ledger files, stored tables and the shared workspace."""
