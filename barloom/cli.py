"""The command line: list the jobs, run one, or run a full study with arguments of your own."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import get_all_jobs
from barloom.plans.full_study import Study, run_full_study
from barloom.session import start_session
from barloom.settings import SplitConfig, TrainingConfig, WindowConfig, require
from barloom.sources.tables import MEASURES
from barloom.streaming.feed import TriggerConfig

Task = Callable[[SparkSession], DataFrame]

WINDOW_PAIR_OPTION = {"type": int, "nargs": 2, "metavar": ("LONG", "SHORT")}
# Each option overrides the job parameter or nested dataclass field of the same name.
SETTING_OPTIONS = {
    "measure": {"choices": MEASURES, "help": "the column that serves as the price"},
    "sweep_sizes": {"type": int, "nargs": "+"},
    "windows": WINDOW_PAIR_OPTION,
    "forecast_windows": WINDOW_PAIR_OPTION,
    "capital": {"type": float},
    "order_size": {"type": int, "help": "shares per trade"},
    "report_dir": {
        "help": "stored report of an earlier comparison, whose winners to enhance"
    },
    "split": {"type": float, "nargs": 2, "metavar": ("TRAIN", "VALIDATION")},
    **{field.name: {"type": type(field.default)} for field in fields(TrainingConfig)},
}


def main(argv: Sequence[str] | None = None) -> None:
    run_command(_build_parser(), get_all_jobs(), argv)


def run_command(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> None:
    """List `jobs`, or run the task from the command's `make_task` and show or write its result."""
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        task = arguments.make_task(arguments)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    result_df = task(start_session(arguments.master))
    if arguments.result is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(arguments.result)


def common_options() -> argparse.ArgumentParser:
    """Return a parent parser with the options shared by all commands that run a job."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave out under spark-submit"
    )
    parser.add_argument(
        "--result", help="new Parquet folder for the result, instead of showing it"
    )
    return parser


def _make_job_task(arguments: argparse.Namespace) -> Task:
    job = get_all_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    kwargs = {}
    if arguments.out is not None:
        require(
            "out_dir" in job_params, f"{arguments.job} keeps no tables; use --result"
        )
        kwargs["out_dir"] = arguments.out
    if arguments.interval or arguments.max_files:
        require("pace" in job_params, f"{arguments.job} is not a streaming job")
        kwargs["pace"] = TriggerConfig(arguments.interval, arguments.max_files)
    overrides = _parse_settings(arguments)
    for name in job_params.keys() - {"spark", "data_dir", "out_dir", "pace"}:
        kwargs[name] = _apply_overrides(name, job_params[name].default, overrides)
    unused_flags = ", ".join(f"--{name.replace('_', '-')}" for name in overrides)
    require(not overrides, f"{arguments.job} does not take {unused_flags}")
    return partial(job, data_dir=arguments.data, **kwargs)


def _make_study_task(arguments: argparse.Namespace) -> Task:
    base_study = Study(
        arguments.symbols and tuple(arguments.symbols), arguments.start, arguments.end
    )
    study = _apply_overrides("study", base_study, _parse_settings(arguments))
    paths = (arguments.bars, arguments.pairs, arguments.out)
    return lambda spark: run_full_study(spark, *paths, study)


def _parse_settings(arguments: argparse.Namespace) -> dict[str, object]:
    """Convert the `SETTING_OPTIONS` set on the command line to the types that jobs expect."""
    overrides = {
        name: value
        for name in SETTING_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    for name, config_cls in {
        "windows": WindowConfig,
        "forecast_windows": WindowConfig,
        "split": SplitConfig,
    }.items():
        if name in overrides:
            overrides[name] = config_cls(*overrides[name])
    return {
        name: tuple(v) if isinstance(v, list) else v for name, v in overrides.items()
    }


def _apply_overrides(
    name: str, default: object, overrides: dict[str, object]
) -> object:
    """Apply `overrides` to `default`, recursing into dataclass fields. Pops the entries it uses."""
    if name in overrides or not is_dataclass(default):
        return overrides.pop(name, default)
    field_names = [field.name for field in fields(default)]
    return replace(
        default,
        **{n: _apply_overrides(n, getattr(default, n), overrides) for n in field_names},
    )


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = common_options()
    parent_parser.add_argument(
        "--out", help="folder for the job's tables; name it again to resume"
    )
    for name, options in SETTING_OPTIONS.items():
        parent_parser.add_argument(f"--{name.replace('_', '-')}", **options)

    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[parent_parser], help="run one job"
    )
    run_parser.set_defaults(make_task=_make_job_task)
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--interval", help="keep a stream running, such as every '1 minute'"
    )
    run_parser.add_argument(
        "--max-files", type=int, help="most feed files per micro-batch"
    )

    study_parser = subparsers.add_parser(
        "study", parents=[parent_parser], help="run the full study"
    )
    study_parser.set_defaults(make_task=_make_study_task)
    _add_study_arguments(study_parser.add_argument)
    return parser


def _add_study_arguments(add_argument: Callable) -> None:
    add_argument("--bars", required=True, help="path of the bars table")
    add_argument("--pairs", required=True, help="path of the pairs table")
    add_argument("--symbols", nargs="+", help="study only these symbols")
    add_argument(
        "--start", type=datetime.date.fromisoformat, help="first day, as YYYY-MM-DD"
    )
    add_argument(
        "--end", type=datetime.date.fromisoformat, help="last day, included in full"
    )
