"""Entry point for `python -m gustline` and spark-submit."""

from gustline.cli import main

if __name__ == "__main__":
    main()
