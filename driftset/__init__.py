"""Turn a catalogue of labelled particle images into machine-learning datasets with Spark."""

from driftset.settings import DatasetSettings, ImageSettings

__all__ = ["DatasetSettings", "ImageSettings"]
__version__ = "0.1.0"
