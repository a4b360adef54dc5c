SELECT objid, taxon, img_file_name, string_split(source, '.')[2] AS ext, source, dest
FROM labelled_objects
