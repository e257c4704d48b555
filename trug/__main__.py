"""Entry point for ``python -m trug`` and ``spark-submit``."""

from trug.cli import main

if __name__ == "__main__":
    main()
