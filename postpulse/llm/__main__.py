"""CLI entry point for the corpus jobs: `python -m postpulse.llm`."""

import sys

from postpulse.cli import main
from postpulse.llm import jobs
from postpulse.plans.catalog import discover_jobs

if __name__ == "__main__":
    sys.exit(
        main(
            jobs=discover_jobs(jobs),
            about="Preparing text corpora for training, on Spark.",
        )
    )
