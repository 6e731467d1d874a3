"""Entry point for ``python -m bandfunnel`` and for ``spark-submit``."""

from bandfunnel.cli import main

if __name__ == "__main__":
    main()
