SELECT row_number() OVER (ORDER BY sname, nid) AS list_position, nid, entity_nid, sname, business_name,
    count(*) OVER () AS full_size
FROM cat_fields QUALIFY list_position BETWEEN 101 AND 600
