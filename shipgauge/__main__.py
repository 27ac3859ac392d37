"""Entry point for ``python -m shipgauge`` and ``spark-submit``."""

from shipgauge.cli import main

if __name__ == "__main__":
    main()
