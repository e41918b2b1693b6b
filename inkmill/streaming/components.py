"""Incremental PCA over the message stream."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inkmill.models import pca
from inkmill.sources.versions import Versions
from inkmill.sources.workspace import Workspace, create_empty_df
from inkmill.streaming.batches import Arrival, IntakeConfig, start_batch_stream


def track_components(
    lines: DataFrame,
    out: Workspace,
    intake: IntakeConfig = IntakeConfig(),
    n_components: int = pca.N_COMPONENTS,
) -> StreamingQuery:
    """Update the stored ``moments`` with each trigger's new samples and save the ``components``.

    The components reflect all samples so far, without rereading earlier samples.
    """
    moment_versions = Versions(out, "moments", "trigger_no", pca.MOMENTS_SCHEMA)

    def update_components(arrival: Arrival) -> None:
        moments = pca.Moments.of(arrival.new_samples())
        if (prev_version := moment_versions.latest_before(arrival.trigger)) is not None:
            moments += pca.Moments.from_frame(moment_versions.load(prev_version))
        moment_versions.save(arrival.trigger, moments.to_frame(out.spark))
        _get_model_versions(out).save(
            arrival.trigger, pca.components(out.spark, moments, n_components)
        )

    return start_batch_stream(lines, out, intake, update_components)


def latest_components(out: Workspace) -> DataFrame:
    """Return the latest model saved by ``track_components``, or an empty DataFrame if none."""
    version = _get_model_versions(out).latest_before(sys.maxsize)
    return (
        create_empty_df(out.spark, pca.MODEL_SCHEMA)
        if version is None
        else _get_model_versions(out).load(version)
    )


def _get_model_versions(out: Workspace) -> Versions:
    return Versions(out, "components", "trigger_no", pca.MODEL_SCHEMA)
