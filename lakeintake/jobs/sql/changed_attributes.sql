WITH
-- include: held_attributes
SELECT object_level, nid, attr_name, old_value, new_value, edit_seq
FROM metadata_edits JOIN held USING (object_level, nid, attr_name)
QUALIFY edit_seq = max(edit_seq) OVER (PARTITION BY object_level, nid, attr_name)
    AND old_value IS DISTINCT FROM new_value
