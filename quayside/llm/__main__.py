"""Command-line entry point for the corpus jobs: ``python -m quayside.llm``."""

from quayside.cli import main
from quayside.llm import jobs

if __name__ == "__main__":
    main(packages=[jobs])
