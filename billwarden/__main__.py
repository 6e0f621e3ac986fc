"""CLI entry point for ``python -m billwarden`` and ``spark-submit``."""

from billwarden.cli import main

main()
