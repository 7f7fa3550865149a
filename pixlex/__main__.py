"""Entry point for ``python -m pixlex`` and ``spark-submit``."""

from pixlex.cli import main

if __name__ == "__main__":
    main()
