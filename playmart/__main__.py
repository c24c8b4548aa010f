"""Entry point for `python -m playmart` and for spark-submit."""

import sys

from playmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
