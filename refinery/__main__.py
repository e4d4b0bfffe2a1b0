"""Command-line entry point: python -m refinery --help."""

from refinery.cli import main

main()
