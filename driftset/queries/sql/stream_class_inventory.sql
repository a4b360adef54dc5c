SELECT taxon, lineage, n FROM class_paths WHERE level = 'level1'
