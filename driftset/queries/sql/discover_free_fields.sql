SELECT project_id, name, kind, column_name, count(value) AS n_present, count(number) AS n_numeric
FROM declared_fields
FULL JOIN free_values USING (project_id, name)
GROUP BY ALL
