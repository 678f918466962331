"""CLI entry point for corpus jobs: `python -m tillbook.llm <job> <source> [options]`."""

from tillbook.cli import main
from tillbook.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
