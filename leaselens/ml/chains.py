"""Fit and apply chains of stages without recomputing upstream joins.

``Pipeline.fit`` and ``PipelineModel.transform`` give the same results, but with them each history stage
profiles its input before joining, which recomputes the joins of all upstream stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame

from leaselens.functions.cells import cols
from leaselens.ml.history_stages import HistoryModel, HistoryStage
from leaselens.ml.row_stages import FeatureStage
from leaselens.storage import checkpoint


def fit_chain(
    stages: Sequence[Estimator | Transformer], history: DataFrame
) -> PipelineModel:
    """Fit stages in order, applying upstream stages to the history only when a later stage needs their output."""
    fitted: list[Transformer] = []
    num_applied = 0
    for stage in stages:
        if isinstance(stage, Estimator):
            required_cols = (
                stage.history_columns if isinstance(stage, HistoryStage) else None
            )
            while num_applied < len(fitted) and not _has_final_columns(
                required_cols, history, fitted[num_applied:]
            ):
                history = fitted[num_applied].transform(history)
                num_applied = num_applied + 1
            stage = stage.fit(history)
        fitted.append(stage)
    return PipelineModel(fitted)


def apply_chain(
    model: PipelineModel, dataset: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Apply fitted stages, sharing a checkpointed projection of the join keys for profiling.

    The projection is built on first use, unless the caller passes an existing one as ``census``.
    """
    stages, checkpoint_index = model.stages, 0
    for i, stage in enumerate(stages):
        if not isinstance(stage, HistoryModel):
            dataset = stage.transform(dataset)
            continue
        if census is None or not _has_final_columns(
            stage.match_columns, census, stages[checkpoint_index:i]
        ):
            join_keys = {
                name
                for other in stages
                if isinstance(other, HistoryModel)
                for name in other.match_columns
            }
            census = checkpoint(
                dataset.select(*cols(sorted(join_keys.intersection(dataset.columns))))
            )
            checkpoint_index = i
        dataset = stage.attach(dataset, census)
    return dataset


def _has_final_columns(
    columns: Sequence[str] | None, df: DataFrame, stages: Sequence[Transformer]
) -> bool:
    """Return whether ``df`` has all of ``columns`` and none of ``stages`` can overwrite them.

    Feature stages only write columns that start with their prefix.
    """
    if columns is None or not all(isinstance(stage, FeatureStage) for stage in stages):
        return False
    prefixes = tuple(stage.settings.prefix for stage in stages)
    return all(name in df.columns and not name.startswith(prefixes) for name in columns)
