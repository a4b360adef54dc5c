SELECT
    objid,
    name,
    CASE WHEN NOT is_text THEN number END AS number_value,
    CASE WHEN is_text AND value NOT IN ('', 'NA') THEN value END AS text_value
FROM free_values
JOIN declared_fields USING (project_id, name)
SEMI JOIN labelled_objects USING (objid)
WHERE name NOT IN ('tag', 'x', 'y', 'bx', 'by', 'xstart', 'ystart')
    AND (number_value IS NOT NULL OR text_value IS NOT NULL)
