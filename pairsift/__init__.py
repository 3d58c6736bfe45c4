"""Imbalanced binary classification of wide tables on Spark, from raw text files to evaluated models."""

from pairsift.spec import CONTACT_FEATURES, FeatureSpec

__all__ = ["CONTACT_FEATURES", "FeatureSpec"]
