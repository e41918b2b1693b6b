"""A nearest-class-mean classifier that serves as a baseline and a template for custom learners."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrow import OutputSchema, map_tables, split_by
from inkmill.functions.features import feature_matrix
from inkmill.models.kmeans import assign


class NearestClassMean:
    """Predicts the label with the nearest mean image, breaking ties by the lowest label."""

    def fit(self, samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per group and ``label``, with the ``mean`` of its images."""
        keys = [*by, "label"]
        output_schema = OutputSchema(samples, keys, "n_rows BIGINT, sums ARRAY<DOUBLE>")

        def compute_partial_sums(batch: pa.Table) -> Iterator[pa.Table]:
            for _, class_rows in split_by(batch, keys):
                sums = feature_matrix(class_rows["image"]).sum(axis=0)
                yield output_schema.summarize(
                    class_rows, {"n_rows": [class_rows.num_rows], "sums": [sums]}
                )

        return (
            map_tables(
                samples.select(*keys, "image"), compute_partial_sums, output_schema
            )
            .selectExpr(*keys, "n_rows", "posexplode(sums) AS (place, value)")
            .groupBy(*keys, "place")
            .agg(F.expr("sum(value) / sum(n_rows) AS value"))
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(struct(place, value))).value AS mean"))
        )

    def predict(
        self, model: DataFrame, samples: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``prediction`` and the ``sq_distance`` to the predicted class's mean."""
        centers_df = model.withColumnsRenamed({"label": "cluster_no", "mean": "center"})
        return assign(samples, centers_df, by).withColumnRenamed(
            "cluster_no", "prediction"
        )
