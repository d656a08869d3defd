"""Entry point for ``python -m newstone`` and spark-submit."""

from newstone.cli import main

if __name__ == "__main__":
    main()
