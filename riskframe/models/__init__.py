"""Gradient-boosted trees for binary (0/1) classification, trained with Spark MLlib on a ``FeatureMatrix``."""
