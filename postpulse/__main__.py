"""CLI entry point. Run `python -m postpulse`, or pass this file to spark-submit."""

import sys

from postpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
