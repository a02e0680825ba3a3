"""Entry point for ``python -m tablehaul`` and for ``spark-submit``."""

import sys

from tablehaul.cli import main

if __name__ == "__main__":
    sys.exit(main())
