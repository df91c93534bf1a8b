"""The warehouse layers: staging, clean tables, lookups, the fact table and the run ledger."""
