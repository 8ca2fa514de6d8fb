"""Entry point for ``python -m fillflow`` and ``spark-submit``."""

import sys

from fillflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
