"""Run a job with ``python -m foreglass``, or pass this file to ``spark-submit``."""

from foreglass.cli import main

if __name__ == "__main__":
    main()
