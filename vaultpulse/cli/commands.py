"""Registration and dispatch of CLI subcommands."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException

from vaultpulse.session import build_session


class Option(NamedTuple):
    name: str
    details: dict[str, Any]


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Build an argument specification for `ArgumentParser.add_argument`."""
    return Option(name, {"help": help_text, **kwargs})


class Commands:
    """Decorator that registers a function as a subcommand.

    The function name becomes the command name and its docstring the help text. Options are passed as keyword arguments.
    """

    def __init__(self) -> None:
        self._declared: list[tuple[Callable, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Callable], Callable]:
        def register(handler: Callable) -> Callable:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, options in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for argument in options:
                parser.add_argument(argument.name, **argument.details)


def run_command(
    program: str,
    description: str,
    registries: Sequence[Commands],
    argv: Sequence[str] | None,
) -> None:
    """Parse `argv` and run the selected command, passing a SparkSession if it has a `spark` parameter."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master",
        help="a Spark master such as 'local[8]'; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for registry in registries:
        registry.add_to(subparsers)
    arguments = vars(parser.parse_args(argv))
    handler = arguments.pop("run")
    master = arguments.pop("master")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vaultpulse").setLevel(logging.INFO)
    if "spark" in inspect.signature(handler).parameters:
        arguments["spark"] = build_session(master)
    try:
        handler(**arguments)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
