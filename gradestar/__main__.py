"""Run a job with ``python -m gradestar``, or by passing this file to ``spark-submit``."""

from gradestar.cli import main

if __name__ == "__main__":
    main()
