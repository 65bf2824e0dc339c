"""CLI entry point for `python -m ledgermatch` and `spark-submit`."""

import sys

from ledgermatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
