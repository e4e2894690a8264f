"""Entry point for ``python -m touchtrail`` and ``spark-submit``."""

from touchtrail.cli import main

if __name__ == "__main__":
    main()
