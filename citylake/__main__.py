"""Entry point: run as ``python -m citylake``, or pass this file to ``spark-submit``."""

from citylake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
