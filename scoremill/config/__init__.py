"""Default configuration files bundled with the library."""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

# A local path on the submitting machine, or a package resource (possibly inside a zip archive).
ConfigFile = str | Traversable

QUALITY_RULES = files(__name__) / "quality_rules.json"
METRICS = files(__name__) / "metrics.yaml"
ACTIVITY_METRICS = files(__name__) / "activity_metrics.yaml"
LOOKUP_VALUES = files(__name__) / "lookups.yaml"


def read_config(source: ConfigFile) -> str:
    return (Path(source) if isinstance(source, str) else source).read_text(
        encoding="utf-8"
    )
