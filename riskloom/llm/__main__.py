"""CLI entry point for the corpus jobs: ``python -m riskloom.llm JOB --data FOLDER``."""

from riskloom.catalogue import discover_jobs
from riskloom.cli import main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
