"""Exact and approximate account-level analysis of purchases and payments."""
