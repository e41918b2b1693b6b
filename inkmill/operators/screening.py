"""Validate samples and filter out or quarantine the invalid ones."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from inkmill.functions import images
from inkmill.functions.features import compact_images
from inkmill.session import cached
from inkmill.sources.workspace import Workspace


def filter_valid_samples(samples: DataFrame, labelled: bool = True) -> DataFrame:
    """Return the samples with a valid ``image`` array and, if ``labelled``, a non-null label."""
    if labelled:
        samples = samples.filter("label IS NOT NULL")
    return samples.filter(_image_defect(samples).isNull())


@contextmanager
def screened(samples: DataFrame, out: Workspace) -> Iterator[DataFrame]:
    """Yield the valid labelled samples, compacted and cached, from a single scan of ``samples``.

    Rejected rows are written to the ``set_aside`` table with a ``reason`` instead of their image.
    """
    reason = F.coalesce(
        _image_defect(samples), F.when(F.col("label").isNull(), "no_label")
    )
    flagged = samples.withColumn("reason", reason).withColumn(
        "image", F.expr("if(reason IS NULL, image, NULL)")
    )
    with cached(compact_images(flagged)) as rows:
        out.save("set_aside", rows.filter("reason IS NOT NULL").drop("image"))
        yield rows.filter("reason IS NULL").drop("reason")


def _image_defect(samples: DataFrame) -> Column:
    is_raw = isinstance(samples.schema["image"].dataType.elementType, IntegralType)
    return (images.pixel_defect if is_raw else images.feature_defect)(F.col("image"))
