"""Batch and streaming PySpark pipelines for windowed ML features from interaction events."""

from featuretide.session import build_session
from featuretide.settings import FeatureSettings, Windowing

__all__ = ["FeatureSettings", "Windowing", "build_session"]
