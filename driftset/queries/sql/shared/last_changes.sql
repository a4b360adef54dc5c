SELECT *
FROM label_changes
QUALIFY row_number() OVER (PARTITION BY objid ORDER BY changed_at DESC, change_id DESC) = 1
