"""Entry point for `python -m rillwork` and spark-submit."""

from rillwork.cli import main

if __name__ == "__main__":
    main()
