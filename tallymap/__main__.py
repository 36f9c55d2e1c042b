"""Entry point for `python -m tallymap` and for `spark-submit`."""

from tallymap.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
