"""The command line of the corpus jobs: ``python -m deedflow.llm <job> <source> [options]``."""

from deedflow.catalog import discover_jobs
from deedflow.cli import main
from deedflow.llm import jobs

if __name__ == "__main__":
    main(catalog=discover_jobs(jobs))
