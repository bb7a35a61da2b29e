"""Entry point for `python -m linernotes` and for `spark-submit`."""

from linernotes.cli import main

if __name__ == "__main__":
    main()
