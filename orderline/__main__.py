"""Entry point for ``python -m orderline``."""

from orderline.cli import main

if __name__ == "__main__":
    main()
