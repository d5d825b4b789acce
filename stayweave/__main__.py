"""Entry point for `python -m stayweave` and for `spark-submit`."""

from stayweave.cli import main

if __name__ == "__main__":
    main()
