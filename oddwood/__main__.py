"""CLI entry point for `python -m oddwood` and `spark-submit oddwood/__main__.py`."""

from oddwood.cli import main

if __name__ == "__main__":
    main()
