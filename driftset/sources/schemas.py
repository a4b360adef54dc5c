"""Schemas of the input tables.

Timestamps are UTC values stored without a time zone, so results do not depend on the session time
zone.
"""

SCHEMAS = {
    "catalogue_objects": (
        "objid bigint, project_id bigint, sample_id bigint, status string, txo_id bigint,"
        " txo_display_name string, img_file_name string, obj_latitude double,"
        " obj_longitude double, free map<string, string>"
    ),
    "project_samples": "sample_id bigint, project_id bigint, name string",
    "project_columns": "project_id bigint, name string, kind string",
    "project_settings": (
        "project_id bigint, dataset string, grouping_level string, val_share double,"
        " test_share double, crop int, decorner boolean, threshold int, dilate_erode int,"
        " save_particle boolean"
    ),
    "taxonomy": "txo_id bigint, ancestors array<string>",
    "taxon_links": "txo_id bigint, parent_id bigint, name string",
    "grouping_sheet": (
        "id bigint, lineage string, level0 string, n0 bigint, level1 string, level2 string,"
        " level3 string, note string"
    ),
    "label_changes": (
        "change_id bigint, objid bigint, status string, txo_id bigint, txo_display_name string,"
        " annotator_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "vault_files": "path string, sample_id bigint, stored_at timestamp_ntz, content binary",
    "image_rasters": (
        "objid bigint, image struct<height: int, width: int, channels: int, data: binary>"
    ),
    "stored_files": "relative_path string, length bigint",
    "earlier_features": (
        "objid bigint, measured_at timestamp_ntz, area bigint, convex_area bigint,"
        " filled_area bigint, euler_number bigint, min_intensity bigint, max_intensity bigint,"
        " mean_intensity double, eccentricity double, equivalent_diameter double,"
        " major_axis_length double, minor_axis_length double, perimeter double, solidity double"
    ),
}
