"""User-configurable settings for building a dataset."""

from __future__ import annotations

import json
import re
import tomllib
from dataclasses import asdict, dataclass

# Native fields that only record an object's position on the scan or its tag.
USELESS_FEATURES = ("tag", "x", "y", "bx", "by", "xstart", "ystart")

LEVEL_NAME = re.compile(r"level\d+")

COMPRESSIONS = ("uncompressed", "snappy", "gzip", "zstd", "lz4_raw")


def validate_compression(codec: str) -> None:
    if codec not in COMPRESSIONS:
        raise ValueError(
            f"unknown compression {codec!r}; choose from {list(COMPRESSIONS)}"
        )


@dataclass(frozen=True)
class ImageSettings:
    """Settings for image preprocessing and particle segmentation.

    Attributes:
        crop: Pixel rows to drop at the bottom, where instruments print a scale bar.
        decorner: Whiten very dark pixels, such as the corners left by a round lens.
        threshold: A pixel is foreground if its darkness, 255 minus its value, is above this.
        dilate_erode: Radius of the morphological closing that reconnects thin parts; 0 disables it.
        save_particle: Save the particle on a white background instead of the whole cropped image.
        grayscale: Use the first channel only. Otherwise a pixel's darkness comes from its darkest
            colour channel, and saved images keep every channel.
    """

    crop: int = 31
    decorner: bool = False
    threshold: int = 4
    dilate_erode: int = 0
    save_particle: bool = True
    grayscale: bool = True

    def __post_init__(self) -> None:
        for name in ("crop", "threshold", "dilate_erode"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{name} must be a whole number of at least 0, not {value!r}"
                )
        for name in ("decorner", "save_particle", "grayscale"):
            if not isinstance(getattr(self, name), bool):
                raise ValueError(
                    f"{name} must be true or false, not {getattr(self, name)!r}"
                )

    def to_json(self) -> str:
        """Serialise to JSON, stored with each measurement to detect results from other settings."""
        return json.dumps(asdict(self), sort_keys=True)


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for building one dataset from a catalogue.

    Attributes:
        level: The grouping sheet column that defines the classes.
        val_share: Fraction of each class held out for validation.
        test_share: Fraction of each class held out for testing.
        seed: Seed for the train/validation/test split.
        useless_features: Native fields excluded from the dataset.
        projects: The projects to include; ``None`` includes all.
        strict: Fail on a duplicate sheet id or a missing original image instead of reporting it.
        compression: Compression codec for the extraction's Parquet files.
        images: Image processing settings.
    """

    level: str = "level1"
    val_share: float = 0.15
    test_share: float = 0.15
    seed: int = 1
    useless_features: tuple[str, ...] = USELESS_FEATURES
    projects: tuple[int, ...] | None = None
    strict: bool = False
    compression: str = "snappy"
    images: ImageSettings = ImageSettings()

    def __post_init__(self) -> None:
        if not LEVEL_NAME.fullmatch(self.level):
            raise ValueError(f"unknown grouping level {self.level!r}")
        validate_compression(self.compression)
        for name in ("val_share", "test_share"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie between 0 and 1, not {getattr(self, name)!r}"
                )

    @classmethod
    def from_toml(cls, text: str) -> DatasetSettings:
        """Parse TOML settings, with image options under ``[images]``. Unknown keys are an error."""
        values = tomllib.loads(text)
        images = ImageSettings(**values.pop("images", {}))
        tuple_values = {
            name: tuple(value)
            for name, value in values.items()
            if isinstance(value, list)
        }
        return cls(**values | tuple_values, images=images)
