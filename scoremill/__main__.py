"""Command-line entry point."""

from scoremill.cli import main

main()
