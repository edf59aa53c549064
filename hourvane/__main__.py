"""Entry point for `python -m hourvane` and for spark-submit."""

from hourvane.cli import main

if __name__ == "__main__":
    main()
