"""CLI entry point for ``python -m logwharf.llm`` and ``spark-submit``."""

from logwharf.llm.cli import main

if __name__ == "__main__":
    main()
