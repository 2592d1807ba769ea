"""Entry point for running the corpus commands with `python -m rillwork.llm` or spark-submit."""

from rillwork.llm.cli import PROGRAM

if __name__ == "__main__":
    PROGRAM.run()
