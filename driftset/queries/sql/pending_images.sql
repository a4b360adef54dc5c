SELECT objid, taxon, dest, needs_image, needs_features FROM pending_objects
