"""Entry point for ``python -m orderstrata`` and for ``spark-submit``."""

from orderstrata.cli import main

if __name__ == "__main__":
    main()
