"""Score rows with per-group models, distributed by broadcast or shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from inkmill.functions.arrow import OutputSchema, map_tables, repeat_keys, split_by
from inkmill.functions.features import compact_images, feature_matrix
from inkmill.operators.groups import GroupSizes

# Session config key for the maximum size, in bytes, of a model table that can be broadcast.
BROADCAST_CONFIG_KEY = "spark.inkmill.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

# Target number of rows per model replica when the model table is too large to broadcast.
ROWS_PER_SLICE = 8192

# Grouped input is scored in larger batches so that each model gets enough rows per call.
GROUPED_BATCH_BYTES = 24 << 20

# Maximum number of images converted to doubles at a time.
ROWS_PER_MATMUL = 1024

# Takes a group's model rows and a batch of its sample rows, and returns result tables.
Scorer = Callable[[pa.Table, pa.Table], Iterable[pa.Table]]


def apply_models(
    rows: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    scorer: Scorer,
    layout: OutputSchema,
) -> DataFrame:
    """Apply ``scorer`` to the rows of each ``by`` group and the matching rows of ``models``.

    A group without a model gets an empty model table. If ``models`` is small enough, it is
    broadcast to avoid a shuffle. Otherwise each group is split into slices of bounded size, and
    the group's model is replicated to every slice.
    """
    strategy = apply_by_broadcast if can_broadcast(models) else apply_by_shuffle
    return strategy(rows, models, by, scorer, layout)


def can_broadcast(models: DataFrame) -> bool:
    """Return whether the estimated size of ``models`` is within the broadcast threshold.

    The estimate assumes numeric or numeric array columns, at eight bytes per value.
    """
    limit = int(
        models.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    size_exprs = [
        f"bigint(size({field.name}))" if isinstance(field.dataType, ArrayType) else "1"
        for field in models.schema
    ]
    return (
        models.selectExpr(f"8 * coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= limit
    )


def apply_by_broadcast(
    rows: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    scorer: Scorer,
    layout: OutputSchema,
) -> DataFrame:
    """Broadcast implementation of ``apply_models``; ``models`` must satisfy ``can_broadcast``."""
    model_table = models.toArrow()
    empty_model = model_table.schema.empty_table()
    broadcast_models = rows.sparkSession.sparkContext.broadcast(
        dict(split_by(model_table, by))
    )

    def score_batch(batch: pa.Table) -> Iterator[pa.Table]:
        for key, group in split_by(batch, by):
            yield from scorer(broadcast_models.value.get(key, empty_model), group)

    return map_tables(rows, score_batch, layout, GROUPED_BATCH_BYTES if by else 0)


def apply_by_shuffle(
    rows: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    scorer: Scorer,
    layout: OutputSchema,
    slice_rows: int | None = None,
) -> DataFrame:
    """Shuffle implementation of ``apply_models``, for model tables of any size.

    Increase ``slice_rows`` for large models.
    """
    group_sizes = GroupSizes(rows, by)
    rows = compact_images(rows)
    n_slices = f"greatest(ceil(group_rows / {slice_rows or ROWS_PER_SLICE}), 1)"
    salt = F.pmod(F.xxhash64(*rows.columns), F.expr(n_slices))
    salted_rows = group_sizes.attach(rows).withColumn("_slice", salt)
    replicas = group_sizes.attach(models).withColumn(
        "_slice", F.expr(f"explode(sequence(0L, {n_slices} - 1))")
    )

    def score_slice(batch: pa.Table, model: pa.Table) -> pa.Table:
        results = scorer(model, batch) if batch.num_rows else []
        return pa.concat_tables([layout.arrow_schema.empty_table(), *results])

    left, right = (
        df.drop("group_rows").groupBy(*by, "_slice") for df in (salted_rows, replicas)
    )
    return left.cogroup(right).applyInArrow(score_slice, layout.schema)


def score_features(
    samples: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    model_keys: Sequence[str],
    score_fn: Callable[[pa.Table, np.ndarray], dict],
    result_schema: str,
    keep_image: bool = False,
) -> DataFrame:
    """Add the ``result_schema`` columns computed by ``score_fn(model, features)`` to ``samples``.

    ``by`` are the join keys that match samples to models. ``model_keys`` exist only in ``models``
    and distinguish multiple models within a group. Each sample produces one row per model, but
    its image is read only once. Samples without a matching model get nulls.
    """
    if keep_image:
        samples = compact_images(samples)
    passthrough_cols = [
        name for name in samples.columns if keep_image or name != "image"
    ]
    added_schema = StructType(
        [models.schema[name] for name in model_keys]
        + StructType.fromDDL(result_schema).fields
    )
    layout = OutputSchema(samples, passthrough_cols, added_schema)

    def scorer(model_table: pa.Table, batch: pa.Table) -> Iterator[pa.Table]:
        if not model_table.num_rows:
            yield layout.extend(batch, {})
            return
        group_models = [model for _, model in split_by(model_table, model_keys)]
        for start in range(0, batch.num_rows, ROWS_PER_MATMUL):
            rows = batch.slice(start, ROWS_PER_MATMUL)
            features = feature_matrix(rows["image"])
            for model in group_models:
                key_cols = repeat_keys(model, model_keys, rows.num_rows)
                yield layout.extend(rows, {**key_cols, **score_fn(model, features)})

    return apply_models(samples, models, by, scorer, layout)


def stable_argmax(
    estimates: np.ndarray,
    tolerance: np.ndarray,
    exact_score_fn: Callable[[np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Return the index of each row's highest score, resolving ties to the first column.

    ``estimates`` come from a matrix product, whose rounding error depends on a row's position in
    its batch. Columns within ``tolerance`` of a row's maximum are therefore rescored with
    ``exact_score_fn(rows, column)``. This preserves ties and gives identical images equal results.
    """
    best = estimates.argmax(axis=1)
    near_max = estimates >= (estimates.max(axis=1) - tolerance)[:, None]
    ambiguous_rows = np.flatnonzero(near_max.sum(axis=1) > 1)
    if len(ambiguous_rows):
        scores = np.full((len(ambiguous_rows), estimates.shape[1]), -np.inf)
        for column in np.flatnonzero(near_max[ambiguous_rows].any(axis=0)):
            candidate_mask = near_max[ambiguous_rows, column]
            scores[candidate_mask, column] = exact_score_fn(
                ambiguous_rows[candidate_mask], column
            )
        best[ambiguous_rows] = scores.argmax(axis=1)
    return best
