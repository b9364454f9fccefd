"""Entry point for ``python -m driftline`` and ``spark-submit``."""

from driftline.cli import main

if __name__ == "__main__":
    main()
