"""Entry point for `python -m barloom` and for `spark-submit`."""

from barloom.cli import main

if __name__ == "__main__":
    main()
