-- Follows each of "edits" along "pushes", past the attributes in "held" that do not have its value yet.
reached AS (
    SELECT edit_seq, nid, attr_name, old_value, new_value
    FROM edits JOIN held USING (nid, attr_name) WHERE old_value IS DISTINCT FROM new_value
    UNION
    SELECT r.edit_seq, h.nid, h.attr_name, h.old_value, r.new_value
    FROM reached r JOIN pushes p ON p.src = r.nid JOIN held h ON h.nid = p.dst AND h.attr_name = r.attr_name
    WHERE h.old_value IS DISTINCT FROM r.new_value
)
SELECT nid, attr_name, old_value, new_value, edit_seq FROM reached
QUALIFY row_number() OVER (PARTITION BY nid, attr_name ORDER BY edit_seq DESC) = 1
