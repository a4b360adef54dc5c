SELECT txo_id, taxon FROM sheet_classes WHERE level = 'level1' AND taxon IS NOT NULL
