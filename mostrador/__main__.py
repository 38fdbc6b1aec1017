"""CLI entry point for `python -m mostrador` and `spark-submit`."""

from mostrador.cli import main

if __name__ == "__main__":
    main()
