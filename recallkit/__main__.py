"""Entry point for `python -m recallkit` and for spark-submit."""

from recallkit.cli import main

if __name__ == "__main__":
    main()
