"""CLI entry point for ``python -m campusmart`` and spark-submit."""

from campusmart.cli import main

if __name__ == "__main__":
    main()
