"""`python -m tsrisk.llm JOB --data-dir FOLDER [options]` runs one of the corpus jobs."""

from tsrisk.cli import find_module_jobs, main
from tsrisk.llm import queries

raise SystemExit(main(jobs=find_module_jobs(queries)))
