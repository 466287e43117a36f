"""CLI entry point, run with `python -m fleetdeed` or as the spark-submit application file."""

from fleetdeed.cli import main

if __name__ == "__main__":
    main()
