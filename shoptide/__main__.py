"""Entry point for `python -m shoptide` and for `spark-submit`."""

from shoptide.cli import main

if __name__ == "__main__":
    main()
