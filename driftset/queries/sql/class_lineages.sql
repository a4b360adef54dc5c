SELECT level, taxon, common, lineage FROM class_paths
