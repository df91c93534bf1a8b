"""Multi-step warehouse jobs: the daily run, backfills and late-arriving drops."""
