"""CLI entry point for the training-data jobs: ``python -m topicloom.llm JOB INPUT``."""

from topicloom.cli import main
from topicloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
