SELECT lineage, id, level0, n0 FROM inventory_rows
