"""Entry point for ``python -m logstrata`` and ``spark-submit``."""

from logstrata.cli import main

if __name__ == "__main__":
    main()
