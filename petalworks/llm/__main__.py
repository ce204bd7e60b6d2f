"""Entry point for `python -m petalworks.llm`."""

from petalworks.llm.cli import main

if __name__ == "__main__":
    main()
