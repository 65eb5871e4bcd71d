"""Entry point for ``python -m lotline`` and for ``spark-submit``."""

from lotline.cli import main

if __name__ == "__main__":
    main()
