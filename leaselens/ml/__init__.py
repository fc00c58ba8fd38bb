"""``pyspark.ml`` stages: feature transformers, boosted trees, evaluation and tuning."""

from leaselens.ml.chains import apply_chain, fit_chain
from leaselens.ml.history_stages import GroupStats, IntervalStats, NeighborStats, Rollup
from leaselens.ml.row_stages import (
    CopyColumns,
    Formula,
    KeepFeatures,
    MapCells,
    TagFlags,
    TimeParts,
)

__all__ = [
    "CopyColumns",
    "Formula",
    "GroupStats",
    "IntervalStats",
    "KeepFeatures",
    "MapCells",
    "NeighborStats",
    "Rollup",
    "TagFlags",
    "TimeParts",
    "apply_chain",
    "fit_chain",
]
