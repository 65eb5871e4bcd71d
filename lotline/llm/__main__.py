"""Command-line entry point: ``python -m lotline.llm <job> --input <data folder> --output <folder>``."""

from lotline.catalog import get_module_jobs
from lotline.cli import main
from lotline.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
