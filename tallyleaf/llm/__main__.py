"""Run one corpus job: ``python -m tallyleaf.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyleaf.llm import jobs
from tallyleaf.runtime import build_session
from tallyleaf.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a table named after the job."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
        and inspect.signature(job).return_annotation is DataFrame
    }
    parser = argparse.ArgumentParser(prog="tallyleaf.llm")
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args(argv)
    result = jobs_by_name[options.job](build_session(), options.data_dir)
    write_table(result, options.output_dir, options.job)


if __name__ == "__main__":
    main()
