from skyhazard.cli import discover_jobs, main
from skyhazard.llm import jobs

main(jobs=discover_jobs(jobs))
