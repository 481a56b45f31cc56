"""Base classes for dataclass-based ``pyspark.ml`` stages that can be used in and saved with a ``Pipeline``."""

from __future__ import annotations

import dataclasses
import json

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from siftwood.sources.files import Location

_METADATA_PATH = "metadata/part-00000"


class Fitter(Estimator):
    """An estimator whose dataclass fields are its parameters."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Fitted(Model, MLReadable, MLWritable):
    """A model whose dataclass fields hold its state: JSON values, or DataFrames for state that grows with the data."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Fitted):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        state = {
            field.name: getattr(self.stage, field.name)
            for field in dataclasses.fields(self.stage)
        }
        table_names = [
            name for name, value in state.items() if isinstance(value, DataFrame)
        ]
        for name in table_names:
            state.pop(name).write.parquet(f"{path}/{name}")
        stage_cls = type(self.stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "state": state,
            "tables": table_names,
        }
        Location(self.sparkSession, f"{path}/{_METADATA_PATH}").write_text(
            json.dumps(metadata)
        )


class _StageReader(MLReader):
    def __init__(self, kind: type[Fitted]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Fitted:
        metadata = json.loads(
            Location(self.sparkSession, f"{path}/{_METADATA_PATH}").read_text()
        )
        tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in metadata["tables"]
        }
        return self.kind(**metadata["state"], **tables)
