"""Run a corpus job with ``python -m gaugeline.llm`` or by passing this file to ``spark-submit``."""

from gaugeline.llm.cli import main

if __name__ == "__main__":
    main()
