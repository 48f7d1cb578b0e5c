"""Subscriber-retention analytics on Spark.

Turns subscriber and call-detail tables into model features, profiles them,
scores them with boosted-tree churn models held as tree tables, evaluates and
explains those models, trains new ones with MLlib, and scores requests from a
stream.  Every operator is a function from DataFrames to DataFrames.
"""

from attrition.spec import SUBSCRIBER_SPEC, FeatureSpec

__all__ = ["FeatureSpec", "SUBSCRIBER_SPEC"]
