"""The command line. Every job is a command, and its function's parameters are the options."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from shoptide import plans
from shoptide.session import build_session
from shoptide.sinks.console import print_rows
from shoptide.streaming import Source, StreamJob

Command = Callable[..., DataFrame | StreamJob]


def get_commands() -> dict[str, Command]:
    """Everything that the packages of `shoptide.plans` export, by name."""
    names = (module.name for module in pkgutil.iter_modules(plans.__path__))
    packages = (importlib.import_module(f"{plans.__name__}.{name}") for name in names)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Command] | None = None
) -> None:
    """Run the command that `argv` names; it is one of `commands()` unless others are `offered`."""
    options = _build_parser(offered or get_commands()).parse_args(argv)
    arguments = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_parameters(options.command)
    }
    result = options.command(build_session(), **arguments)
    if isinstance(result, StreamJob):
        _run_stream_job(result, options)
    elif options.save:
        result.write.parquet(options.save)
    else:
        print_rows(options.command.__name__, result, options.show)


def _run_stream_job(job: StreamJob, options: argparse.Namespace) -> None:
    if options.every:
        job.printing(options.show).start(options.every).wait()
        return
    if options.keep_open:
        job.catch_up()
    else:
        job.finish()
    if options.show:
        for name in job.tables:
            print_rows(name, job.read(name), options.show)


def _build_parser(offered: Mapping[str, Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptide", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="command")
    for name, command in offered.items():
        description = inspect.getdoc(command)
        options = choices.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(command=command)
        for parameter in _get_parameters(command):
            _add_parameter(options, parameter)
        if inspect.signature(command).return_annotation is StreamJob:
            _add_stream_options(options)
        else:
            options.add_argument(
                "--save", metavar="PATH", help="write the result as a new table"
            )
            options.add_argument(
                "--show", type=int, default=20, help="else print so many rows"
            )
    return parser


def _add_parameter(
    options: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kind = next(iter(get_args(parameter.annotation)), parameter.annotation)
    is_required = parameter.default is parameter.empty
    options.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=str if kind is Source else kind,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=None if is_required else parameter.default,
        help=None if is_required else "default: %(default)s",
    )


def _add_stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--raw", action="store_true", help="read CSV or log text, not Parquet"
    )
    options.add_argument(
        "--max-batch-bytes", type=int, help="limit the input of a micro-batch"
    )
    options.add_argument(
        "--show", type=int, default=0, help="print so many rows of each output"
    )
    mode = options.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 seconds'"
    )
    mode.add_argument(
        "--keep-open", action="store_true", help="stop, but expect more input"
    )


def _get_parameters(command: Command) -> list[inspect.Parameter]:
    """The parameters that follow the session."""
    return list(inspect.signature(command).parameters.values())[1:]


def _resolve_argument(
    parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    value = getattr(options, parameter.name)
    if parameter.annotation is Source:
        return Source(value, options.raw, options.max_batch_bytes)
    return value
