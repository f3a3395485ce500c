"""Entry point for running the CLI with ``python -m pricestrata`` or spark-submit."""

from pricestrata.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
