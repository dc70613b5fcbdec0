"""Expose job functions as CLI commands. Parameters become options, and ``spark`` is injected."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, get_args, get_origin

from trendlearn.jobs.output import read_report
from trendlearn.session import build_session


def run_command(
    program: str, jobs: Mapping[str, Callable], argv: Sequence[str] | None = None
) -> None:
    """Run the job selected by ``argv``, and print its report if it writes one."""
    parser = _build_parser(program, jobs)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if "spark" in inspect.signature(jobs[command]).parameters:
        options["spark"] = build_session(f"{program} {command}")
    try:
        jobs[command](**options)
    except (FileExistsError, ValueError) as error:
        parser.exit(1, f"{program} {command}: {error}\n")
    if "output_path" in options:
        for (line,) in read_report(
            options["spark"], options["output_path"]
        ).toLocalIterator():
            print(line)


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _build_parser(
    program: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_options(parameter),
                )
    return parser


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if get_origin(annotation) is Literal:
        options = {"choices": get_args(annotation)}
    elif get_origin(annotation) is Sequence:
        options = {"type": get_args(annotation)[0], "nargs": "+"}
    else:
        options = {"type": next(iter(get_args(annotation)), annotation)}
    if parameter.default is parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}
