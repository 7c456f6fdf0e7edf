"""Run a corpus job on a folder of tables, and show its result or store it as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from barloom.cli import Task, common_options, run_command
from barloom.jobs import discover_jobs
from barloom.llm import queries

# Maps each supported job parameter to its CLI flag and argparse options.
OPTIONS = {
    "data_dir": ("--data", {"required": True, "help": "folder of the input tables"}),
    "sf_dir": ("--data", {"required": True, "help": "folder of the input tables"}),
    "out_dir": ("--out", {"help": "folder that keeps the tables which the job writes"}),
    "model_dir": ("--model", {"help": "folder of a stored quality model"}),
    "order": ("--order", {"type": int, "help": "most words of an n-gram"}),
    "tokenizer_dir": (
        "--tokenizers",
        {"help": "folder of tokenizer files, or $TOKENIZER_DIR"},
    ),
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the CLI with one subcommand per job. `jobs` defaults to those defined in `queries`."""
    jobs = jobs or discover_jobs(queries)
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name, parents=[common_options()], description=job.__doc__
        )
        job_parser.set_defaults(make_task=partial(_make_task, job))
        for param_name, (flag, options) in OPTIONS.items():
            if param_name in inspect.signature(job).parameters:
                job_parser.add_argument(
                    flag, dest=param_name, default=argparse.SUPPRESS, **options
                )
    run_command(parser, jobs, argv)


def _make_task(job: Callable, arguments: argparse.Namespace) -> Task:
    return partial(
        job, **{name: getattr(arguments, name) for name in OPTIONS if name in arguments}
    )
