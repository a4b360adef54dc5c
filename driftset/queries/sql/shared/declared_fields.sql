SELECT
    *,
    'fre_' || replace(replace(name, '.', '_'), '-', '_') AS column_name,
    bool_or(kind = 'text') OVER (PARTITION BY name) AS is_text
FROM project_columns
