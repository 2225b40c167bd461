"""Entry point for ``python -m orderstrata.llm`` and ``spark-submit``."""

from orderstrata.llm.cli import main

if __name__ == "__main__":
    main()
