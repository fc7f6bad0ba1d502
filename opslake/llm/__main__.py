"""CLI entry point for the corpus jobs: `python -m opslake.llm`."""

from opslake.cli import discover_jobs, main
from opslake.llm import jobs

main(jobs=discover_jobs(jobs))
