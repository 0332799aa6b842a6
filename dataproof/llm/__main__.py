"""CLI entry point for the corpus jobs: `python -m dataproof.llm JOB DATA_DIR [options]`."""

from dataproof.cli import main
from dataproof.llm import jobs
from dataproof.plans.registry import jobs_in

main(jobs=jobs_in(jobs))
