"""Registry of streaming jobs and the catalogue tables they read."""

from __future__ import annotations

from functools import partial

from driftset.catalogue import Catalogue
from driftset.settings import DatasetSettings
from driftset.sources.folders import Folder
from driftset.streaming import images, labels, objects
from driftset.streaming.sinks import StreamJob

_OBJECT_STREAM_JOBS = {
    "extraction": objects.extraction_job,
    "class_inventory": objects.class_inventory_job,
}
_CHANGE_STREAM_JOBS = {
    "current_labels": labels.current_labels_job,
    "daily_validations": labels.daily_validations_job,
}
STREAMS = (
    *_OBJECT_STREAM_JOBS,
    *_CHANGE_STREAM_JOBS,
    "fetch_originals",
    "measure_images",
)


def stream_job(
    name: str,
    catalogue: Catalogue,
    folder: Folder,
    settings: DatasetSettings = DatasetSettings(),
    files_per_batch: int = 1000,
) -> StreamJob:
    """Build the named job from :data:`STREAMS`, reading new Parquet files in its input tables."""
    read_stream = partial(catalogue.stream, files_per_batch=files_per_batch)
    if name in _OBJECT_STREAM_JOBS:
        static_dfs = catalogue["grouping_sheet"], catalogue["taxonomy"]
        return _OBJECT_STREAM_JOBS[name](
            read_stream("catalogue_objects"), *static_dfs, folder, settings.level
        )
    if name in _CHANGE_STREAM_JOBS:
        sheet = catalogue["grouping_sheet"]
        return _CHANGE_STREAM_JOBS[name](
            read_stream("label_changes"), sheet, folder, settings.level
        )
    if name == "fetch_originals":
        return images.fetch_originals_job(
            read_stream("catalogue_objects"), read_stream("vault_files"), folder
        )
    if name == "measure_images":
        return images.measure_images_job(
            read_stream("vault_files"), folder, settings.images
        )
    raise ValueError(f"unknown stream {name!r}; choose from {list(STREAMS)}")
