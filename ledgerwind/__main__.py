"""CLI entry point for ``python -m ledgerwind`` and ``spark-submit``."""

from ledgerwind.cli import main

if __name__ == "__main__":
    main()
