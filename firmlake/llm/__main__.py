"""Entry point for running corpus jobs with ``python -m firmlake.llm`` or ``spark-submit``."""

from firmlake.llm.cli import main

main()
