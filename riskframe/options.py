"""Derive command-line options from a function's signature, so that each parameter is declared only once."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from dataclasses import is_dataclass
from typing import Any, get_args, get_origin


def _iter_parameters(target: Callable) -> Iterator[inspect.Parameter]:
    return (
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    )


def add_options(parser: ArgumentParser, target: Callable) -> None:
    """Add one option per parameter of ``target``. A dataclass parameter expands to one option per field."""
    for parameter in _iter_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if is_dataclass(annotation):
            add_options(parser, annotation)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=(get_args(annotation) or (annotation,))[0],
                nargs="+" if get_origin(annotation) is tuple else None,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )


def build_kwargs(options: Namespace, target: Callable) -> dict[str, Any]:
    """Build the keyword arguments for ``target`` from the parsed options that ``add_options`` registered."""
    kwargs = {}
    for parameter in _iter_parameters(target):
        annotation = parameter.annotation
        value = (
            annotation(**build_kwargs(options, annotation))
            if is_dataclass(annotation)
            else getattr(options, parameter.name)
        )
        kwargs[parameter.name] = tuple(value) if isinstance(value, list) else value
    return kwargs
