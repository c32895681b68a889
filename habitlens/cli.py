"""Command-line interface that runs a job and prints the first rows of its result."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from typing import Any, Literal, get_args, get_origin

from habitlens.commands import COMMANDS
from habitlens.errors import InvalidInput, ModelStateError, TooManyValues
from habitlens.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return its exit code: 1 for invalid input or model state, 0 on success."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    num_rows = arguments.pop("show")
    try:
        command(build_session(f"habitlens {command.__name__}"), **arguments).show(
            num_rows, False
        )
    except (InvalidInput, ModelStateError, TooManyValues) as error:
        print(f"habitlens: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="habitlens")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            options = _get_argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                default = parameter.default
                subparser.add_argument(
                    flag, default=default, help=f"default: {default}", **options
                )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is list:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return {"type": date.fromisoformat if annotation is date else annotation}
