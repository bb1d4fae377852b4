"""Entry point for ``python -m zonetrail`` and for ``spark-submit``."""

from zonetrail.cli import main

if __name__ == "__main__":
    main()
