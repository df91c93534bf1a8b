"""Readers for file drops and input tables, and writers for stored tables and report files."""
