"""CLI entry point. Run `python -m rateio` or pass this file to `spark-submit`."""

from rateio.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
