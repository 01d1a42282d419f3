"""CLI entry point for ``python -m troyline`` and ``spark-submit``."""

from troyline.cli import main

if __name__ == "__main__":
    main()
