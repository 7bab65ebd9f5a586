"""Entry point for ``python -m legwork`` and ``spark-submit``."""

from legwork.cli import main

if __name__ == "__main__":
    main()
