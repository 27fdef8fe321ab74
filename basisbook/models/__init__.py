"""Models trained on the ledger and price history, each evaluated on held-out data."""
