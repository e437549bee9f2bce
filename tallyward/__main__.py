"""Entry point for ``python -m tallyward`` and ``spark-submit``."""

from tallyward.cli import main

main()
