"""CLI entry point for ``python -m catalogsift`` and ``spark-submit``."""

from catalogsift.cli import main

if __name__ == "__main__":
    main()
