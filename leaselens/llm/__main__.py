"""Run a corpus job by name: ``python -m leaselens.llm JOB --data-dir ... [--result-dir ...]``."""

from leaselens.__main__ import main
from leaselens.catalog import get_module_jobs
from leaselens.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
