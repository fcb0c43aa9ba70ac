"""CLI entry point for ``python -m rainmorrow`` and ``spark-submit``."""

from rainmorrow.cli import main

if __name__ == "__main__":
    main()
