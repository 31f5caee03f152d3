"""Entry point for ``python -m cartorio.llm <report> <data_dir>``."""

from cartorio.cli import discover_jobs, main
from cartorio.llm import queries

if __name__ == "__main__":
    main(available=discover_jobs([queries]))
