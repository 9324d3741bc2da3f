"""Entry point for ``python -m gridsentry`` and ``spark-submit``."""

from gridsentry.cli import main

main()
