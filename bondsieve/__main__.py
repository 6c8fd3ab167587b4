"""CLI entry point: run `python -m bondsieve`, or pass this file to `spark-submit`."""

from bondsieve.cli import main

if __name__ == "__main__":
    main()
