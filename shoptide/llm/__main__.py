"""`python -m shoptide.llm <query> --data-dir <folder>` applies an operator to a stored table."""

from shoptide.cli import main
from shoptide.llm import queries

if __name__ == "__main__":
    main(offered={name: getattr(queries, name) for name in queries.__all__})
