"""CLI entry point for ``python -m firmlake`` and ``spark-submit``."""

from firmlake.cli import main

main()
