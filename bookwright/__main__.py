"""CLI entry point for ``python -m bookwright`` and ``spark-submit``."""

import sys

from bookwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
