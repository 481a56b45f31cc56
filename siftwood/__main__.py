"""Entry point for ``python -m siftwood`` and ``spark-submit siftwood/__main__.py``."""

from siftwood.cli import main

if __name__ == "__main__":
    main()
