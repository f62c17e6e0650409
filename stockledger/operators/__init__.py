"""DataFrame operators: planning, ledger, movements, star schema, quality, merges."""
