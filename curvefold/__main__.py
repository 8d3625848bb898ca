"""CLI entry point for ``python -m curvefold`` and ``spark-submit``."""

from curvefold.cli import main

if __name__ == "__main__":
    main()
