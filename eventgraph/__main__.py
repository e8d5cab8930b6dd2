"""CLI entry point for ``python -m eventgraph`` and ``spark-submit``."""

from eventgraph.cli import main

if __name__ == "__main__":
    main()
