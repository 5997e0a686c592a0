"""Discover named queries and commands by introspection, avoiding a manually maintained registry."""

import inspect
from collections.abc import Callable
from importlib import import_module

_QUERY_PACKAGES = (
    "lake",
    "warehouse",
    "plans",
    "quality",
    "reports",
    "scoring",
    "streaming",
    "investigation",
)
_COMMAND_MODULES = ("runs", "lake", "warehouse", "scoring", "streaming", "reports")


def discover_queries() -> dict[str, Callable]:
    """Return the functions in every ``queries`` module; each takes a session and a data directory."""
    return _find_public_functions(
        *(f"tillwatch.{package}.queries" for package in _QUERY_PACKAGES)
    )


def commands() -> dict[str, Callable]:
    """Return the functions exposed as CLI commands, keyed by name."""
    return _find_public_functions(
        *(f"tillwatch.commands.{module}" for module in _COMMAND_MODULES)
    )


def _find_public_functions(*modules: str) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
