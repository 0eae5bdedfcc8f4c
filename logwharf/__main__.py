"""CLI entry point for ``python -m logwharf`` and ``spark-submit``."""

import sys

from logwharf.cli import main

if __name__ == "__main__":
    sys.exit(main())
