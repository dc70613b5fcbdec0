"""Entry point for ``python -m trendlearn.llm`` and for ``spark-submit``."""

from trendlearn.llm.jobs import main

if __name__ == "__main__":
    main()
