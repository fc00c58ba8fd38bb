"""Base class for pipeline stages, with declarative settings and ``PipelineModel``-compatible persistence."""

from __future__ import annotations

import json
import pkgutil
import posixpath
from dataclasses import is_dataclass
from types import SimpleNamespace
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from leaselens.functions.folds import Fold
from leaselens.storage import create_file, read_file

_REQUIRED = object()
_METADATA_FILE = "metadata/part-00000"


class Setting(Param):
    """A ``Param`` that is named after the class attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = _REQUIRED) -> None:
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """A pipeline stage whose constructor takes its :class:`Setting` attributes as keyword arguments."""

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        declared = {setting.name: setting.default for setting in self.params}
        defaults = {
            name: default
            for name, default in declared.items()
            if default is not _REQUIRED
        }
        if missing_or_unknown := sorted(
            (settings.keys() | defaults.keys()) ^ declared.keys()
        ):
            raise TypeError(
                f"{type(self).__name__} lacks or does not take the settings {missing_or_unknown}"
            )
        self._setDefault(**defaults)
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every setting."""
        return SimpleNamespace(
            **{setting.name: self.getOrDefault(setting) for setting in self.params}
        )

    def describe(self) -> str:
        """Return the class name and settings as JSON that is stable across runs. Functions appear by name."""
        return json.dumps(
            [type(self).__name__, vars(self.settings)], default=_describe_setting
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    def save_state(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state. This is a no-op for stages that are not fitted."""

    def load_state(self, spark: SparkSession, path: str) -> None:
        """Load the state written by :meth:`save_state`."""


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self._stage
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "uid": stage.uid,
            "sparkVersion": self.sparkSession.version,
            "paramMap": vars(stage.settings),
        }
        metadata_json = json.dumps(metadata, default=_import_path)
        stage.save_state(self.sparkSession, posixpath.join(path, "state"))
        create_file(
            self.sparkSession,
            posixpath.join(path, _METADATA_FILE),
            metadata_json.encode(),
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]) -> None:
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> Stage:
        metadata = json.loads(
            read_file(self.sparkSession, posixpath.join(path, _METADATA_FILE)),
            object_hook=_imported,
        )
        stage = self._stage_class(**metadata["paramMap"])
        stage.load_state(self.sparkSession, posixpath.join(path, "state"))
        return stage._resetUid(metadata["uid"])


def _describe_setting(value: Any) -> Any:
    return (
        vars(value)
        if is_dataclass(value)
        else getattr(value, "__qualname__", repr(value))
    )


def _import_path(function: Any) -> dict[str, Any]:
    """Serialize a function or fold setting. Functions are saved by import path, never as code."""
    if isinstance(function, Fold):
        return {"$fold": vars(function)}
    try:
        import_path = f"{function.__module__}:{function.__name__}"
        if pkgutil.resolve_name(import_path) is function:
            return {"$function": import_path}
    except (AttributeError, ImportError, ValueError):
        pass
    raise ValueError(
        f"Cannot save {function!r}: define it as a function at the top level of a module"
    )


def _imported(value: dict) -> Any:
    if value.keys() == {"$fold"}:
        return Fold(**value["$fold"])
    return (
        pkgutil.resolve_name(value["$function"])
        if value.keys() == {"$function"}
        else value
    )
