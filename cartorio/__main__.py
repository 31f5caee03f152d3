"""Entry point for ``python -m cartorio`` and ``spark-submit``."""

from cartorio.cli import main

if __name__ == "__main__":
    main()
