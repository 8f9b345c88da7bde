"""CLI entry point for ``python -m cabflow`` and ``spark-submit``."""

import sys

from cabflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
