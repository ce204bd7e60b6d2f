"""Entry point for `python -m petalworks` and for `spark-submit`."""

from petalworks.cli import main

if __name__ == "__main__":
    main()
