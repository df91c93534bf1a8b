"""Data quality: rule checks, gates, quarantine, integrity reports and feed monitoring."""
