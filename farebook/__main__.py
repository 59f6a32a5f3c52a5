"""Entry point for ``python -m farebook`` and ``spark-submit farebook/__main__.py``."""

from farebook.cli import main

if __name__ == "__main__":
    main()
