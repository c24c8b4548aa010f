"""Run a corpus query as `python -m playmart.llm` or through spark-submit."""

from playmart.llm.cli import main

if __name__ == "__main__":
    main()
