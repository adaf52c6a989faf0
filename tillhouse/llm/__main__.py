"""The command line for the corpus jobs: `python -m tillhouse.llm JOB DATA_DIR`."""

from tillhouse.cli import main
from tillhouse.llm.queries import QUERIES

if __name__ == "__main__":
    raise SystemExit(main(jobs={query.__name__: query for query in QUERIES}))
