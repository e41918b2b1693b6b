"""Adapter that exposes any MLlib classifier as a learner."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.features import with_feature_vectors
from inkmill.operators.groups import GroupSizes, map_groups_distributed, rows_of_group
from inkmill.session import cached


@dataclass(frozen=True)
class MllibLearner:
    """Fits a copy of ``estimator`` to each group and saves it in a new folder under ``model_dir``.

    The model table holds the ``path`` of each saved pipeline. Labels may be any integers; they
    are indexed for MLlib and mapped back at prediction time.
    """

    estimator: Estimator
    model_dir: str

    def fit(self, samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Fit and save a pipeline for each group, returning one row per group with its ``path``."""
        spark = samples.sparkSession

        def fit_group(group_df: DataFrame, _: dict) -> DataFrame:
            indexer = StringIndexer(inputCol="label", outputCol="class_index")
            estimator = self.estimator.copy().setParams(
                featuresCol="image",
                labelCol="class_index",
                predictionCol="predicted_index",
            )
            path = f"{self.model_dir}/{uuid.uuid4().hex}"
            with cached(
                with_feature_vectors(group_df.select("label", "image"))
            ) as train_df:
                Pipeline(stages=[indexer, estimator]).fit(train_df).save(path)
            return spark.range(1).select(F.lit(path).alias("path"))

        groups = GroupSizes(samples, by).larger_than(0)
        return map_groups_distributed(samples, groups, by, fit_group, "path STRING")

    def predict(
        self, model: DataFrame, samples: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``prediction`` using each group's saved pipeline."""
        passthrough_df = samples.drop(*by, "image")

        def predict_group(group_df: DataFrame, group: dict) -> DataFrame:
            if (model_row := rows_of_group(model, by, group).first()) is None:
                return group_df.select(
                    *passthrough_df.columns, F.expr("int(NULL) AS prediction")
                )
            pipeline = PipelineModel.load(model_row.path)
            labels = F.lit([int(label) for label in pipeline.stages[0].labels])
            prediction = labels[F.col("predicted_index").cast("int")].alias(
                "prediction"
            )
            return (
                pipeline.stages[1]
                .transform(with_feature_vectors(group_df))
                .select(*passthrough_df.columns, prediction)
            )

        schema = f"{passthrough_df.schema.toNullable().toDDL()}, prediction INT"
        groups = GroupSizes(samples, by).larger_than(0)
        return map_groups_distributed(samples, groups, by, predict_group, schema)
