"""Entry point for ``python -m spendloom`` and ``spark-submit``."""

import sys

from spendloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
