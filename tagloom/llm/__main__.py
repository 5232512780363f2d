"""Entry point for ``python -m tagloom.llm`` and ``spark-submit``."""

from tagloom.llm.cli import main

if __name__ == "__main__":
    main()
