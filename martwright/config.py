"""A refresh job from a TOML file; see ``examples/refresh.toml``."""

import os
import tomllib
from dataclasses import replace
from pathlib import Path

from martwright.datasets import SILVER_TYPES
from martwright.plans.bronze import DEFAULT_JOB_NAME
from martwright.plans.refresh import Locations, RefreshJob
from martwright.sources.database import Database
from martwright.sources.extraction import Source


def load_job(path: str) -> RefreshJob:
    config = tomllib.loads(Path(path).read_text())
    databases = {
        name: database_from_config(entry) for name, entry in config["databases"].items()
    }

    def build_source(entry: dict) -> Source:
        database = databases[entry["database"]] if "database" in entry else None
        return Source(**{**_lists_to_tuples(entry), "database": database})

    return RefreshJob(
        sources=[build_source(entry) for entry in config["sources"]],
        locations=replace(
            Locations.under(config["root"]), **config.get("locations", {})
        ),
        warehouse=databases["warehouse"],
        name=config.get("name", DEFAULT_JOB_NAME),
        types=replace(SILVER_TYPES, **_lists_to_tuples(config.get("types", {}))),
    )


def database_from_config(entry: dict) -> Database:
    """Build a ``Database`` from a config entry. ``password_env`` names the environment variable with the password."""
    settings = {name: value for name, value in entry.items() if value is not None}
    options = dict(settings.pop("options", {}))
    if "user" in settings:
        options["user"] = settings.pop("user")
    if "password_env" in settings:
        options["password"] = os.environ[settings.pop("password_env")]
    return Database(**settings, options=options)


def _lists_to_tuples(entry: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in entry.items()
    }
