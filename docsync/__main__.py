"""Entry point for `python -m docsync` and `spark-submit`."""

from docsync.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
