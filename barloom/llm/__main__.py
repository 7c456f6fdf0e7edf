"""Entry point for `python -m barloom.llm` and for `spark-submit`."""

from barloom.llm.cli import main

if __name__ == "__main__":
    main()
