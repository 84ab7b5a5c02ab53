"""CLI entry point for ``python -m chartloom`` and ``spark-submit chartloom/__main__.py``."""

import sys

from chartloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
