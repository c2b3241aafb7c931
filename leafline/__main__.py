"""Run with ``python -m leafline``, or pass this file to ``spark-submit``."""

from leafline.cli import main

if __name__ == "__main__":
    main()
