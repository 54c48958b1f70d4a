"""Entry point for ``python -m tailfin`` and ``spark-submit``."""

import sys

from tailfin.cli import main

if __name__ == "__main__":
    sys.exit(main())
