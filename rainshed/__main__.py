"""CLI entry point for ``python -m rainshed`` and ``spark-submit``."""

from rainshed.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
