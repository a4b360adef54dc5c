WITH checked AS (
    SELECT
        objid,
        o.project_id,
        txo_id IS NULL AS no_taxon,
        txo_id IS NOT NULL AND ancestors IS NULL AS unknown_taxon,
        s.sample_id IS NULL AS unlisted_sample,
        img_file_name IS NULL AS no_file_name,
        img_file_name IS NOT NULL AND path IS NULL AS not_in_vault,
        coalesce(isnan(obj_latitude), true) OR coalesce(isnan(obj_longitude), true) AS no_position,
        NOT no_position
            AND NOT (obj_latitude BETWEEN -90 AND 90 AND obj_longitude BETWEEN -180 AND 180)
            AS bad_position
    FROM validated_objects o
    LEFT JOIN taxonomy USING (txo_id)
    LEFT JOIN project_samples s ON s.sample_id = o.sample_id AND s.project_id = o.project_id
    LEFT JOIN vault_files ON path = img_file_name
)
SELECT objid, problem, project_id
FROM checked
UNPIVOT (applies FOR problem IN (
    no_taxon, unknown_taxon, unlisted_sample, no_file_name, not_in_vault, no_position, bad_position
))
WHERE applies
