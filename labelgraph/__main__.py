"""Entry point for `python -m labelgraph` and `spark-submit`."""

from labelgraph.cli import main

if __name__ == "__main__":
    main()
