"""Entry point for `python -m snaplens` and spark-submit."""

from snaplens.cli import main

if __name__ == "__main__":
    main()
