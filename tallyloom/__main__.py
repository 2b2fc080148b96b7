"""CLI entry point. Run with `python -m tallyloom`, or pass this file to `spark-submit`."""

from tallyloom.cli import main

if __name__ == "__main__":
    main()
