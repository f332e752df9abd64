"""Entry point for ``python -m crescendo`` and ``spark-submit``."""

from crescendo.cli import main

if __name__ == "__main__":
    main()
