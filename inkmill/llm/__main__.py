"""CLI for the corpus jobs: ``python -m inkmill.llm JOB --data-dir FOLDER``."""

from inkmill.cli import main
from inkmill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
