"""Command-line entry point: `python -m tillhouse.llm JOB`."""

import sys

from tillhouse.cli import discover_jobs, main
from tillhouse.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
