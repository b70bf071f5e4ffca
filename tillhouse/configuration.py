"""Read JSON and YAML configuration files."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

from tillhouse.storage import Storage

Shape = TypeVar("Shape", list, dict)

_YAML_SUFFIXES = (".yaml", ".yml")


def is_configuration(path: str | os.PathLike) -> bool:
    return Path(path).suffix.lower() in (".json", *_YAML_SUFFIXES)


def read_configuration(path: str | os.PathLike, expected_type: type[Shape]) -> Shape:
    """Read a list or dict from a JSON file, or from a YAML file if PyYAML is installed.

    A path with a scheme, such as `hdfs:///mart/sources.json`, is read through the active session.
    """
    file = Path(path)
    if re.match(r"\w{2,}:/", os.fspath(path)):
        text = Storage(SparkSession.active()).read_bytes(os.fspath(path)).decode()
    else:
        text = file.read_text(encoding="utf-8")
    config = (
        _parse_yaml(text) if file.suffix.lower() in _YAML_SUFFIXES else json.loads(text)
    )
    if not isinstance(config, expected_type):
        raise ValueError(f"{file} must hold a {expected_type.__name__}")
    return config


def _parse_yaml(text: str) -> object:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML configuration needs PyYAML; JSON works without it"
        ) from error
    return yaml.safe_load(text)
