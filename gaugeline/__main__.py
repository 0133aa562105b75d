"""CLI entry point: run ``python -m gaugeline``, or pass this file to ``spark-submit``."""

from gaugeline.cli import main

if __name__ == "__main__":
    main()
