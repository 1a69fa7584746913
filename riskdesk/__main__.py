"""CLI entry point for ``python -m riskdesk`` and ``spark-submit``."""

from riskdesk.cli import main

if __name__ == "__main__":
    main()
