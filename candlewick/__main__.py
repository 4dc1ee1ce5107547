"""CLI entry point for ``python -m candlewick`` and ``spark-submit``."""

from candlewick.cli import main

if __name__ == "__main__":
    main()
