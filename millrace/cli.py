"""Command-line interface with one subcommand per function in ``millrace.commands``.

Function parameters map to CLI arguments: those before ``*`` are positional and keyword-only ones become options.
"""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException

from millrace.commands import COMMANDS
from millrace.errors import MillraceError
from millrace.session import build_session
from millrace.sources.files import reading


def main(
    argv: Sequence[str] | None = None,
    commands: Sequence[Callable[..., None]] = COMMANDS,
) -> int:
    """Run one job and return its exit code: 0 on success, or 1 with a one-line error message on invalid input."""
    arguments = vars(_build_parser(commands).parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        with reading():
            command(
                build_session(f"millrace {_to_kebab_case(command.__name__)}"),
                **arguments,
            )
    except (MillraceError, AnalysisException) as error:
        print(f"millrace: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        print("millrace: stopped", file=sys.stderr)
        return 128 + signal.SIGINT
    return 0


def _build_parser(commands: Sequence[Callable[..., None]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run a Millrace job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command in commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def _add_arguments(
    subparser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(parameter.name, metavar=parameter.name.upper())
        elif parameter.default == ():
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                action="append",
                default=[],
                metavar="NAME=VALUE",
            )
        elif parameter.annotation is bool:
            flag_action = argparse.BooleanOptionalAction
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                action=flag_action,
                default=parameter.default,
            )
        else:
            value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            required = parameter.default is parameter.empty
            option = f"--{_to_kebab_case(parameter.name)}"
            subparser.add_argument(
                option, type=value_type, required=required, default=parameter.default
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
