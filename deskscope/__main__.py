"""CLI entry point for ``python -m deskscope`` and ``spark-submit deskscope/__main__.py``."""

import sys

from deskscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
