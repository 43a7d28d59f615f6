"""Entry point for ``python -m rooftally``."""

from rooftally.cli import main

if __name__ == "__main__":
    main()
