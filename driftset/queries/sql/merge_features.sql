SELECT objid, origin, area, mean_intensity
FROM (
    SELECT *, 'new' AS origin FROM particle_sizes
    UNION ALL BY NAME
    SELECT *, 'earlier' AS origin FROM earlier_features
)
SEMI JOIN labelled_objects USING (objid)
QUALIFY row_number() OVER (PARTITION BY objid ORDER BY origin = 'new' DESC, measured_at DESC) = 1
