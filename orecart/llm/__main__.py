from orecart import cli
from orecart.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs), program="orecart.llm")
