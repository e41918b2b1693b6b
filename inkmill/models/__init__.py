"""Learners. A fitted model is a DataFrame, so it is saved and loaded like any other table."""

from inkmill.models.kmeans import KMeans
from inkmill.models.learner import Learner
from inkmill.models.mllib import MllibLearner
from inkmill.models.nearest_mean import NearestClassMean

__all__ = ["KMeans", "Learner", "MllibLearner", "NearestClassMean"]
