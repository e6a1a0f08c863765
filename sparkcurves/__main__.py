"""CLI entry point for ``python -m sparkcurves`` and ``spark-submit``."""

from sparkcurves.cli import main

if __name__ == "__main__":
    main()
