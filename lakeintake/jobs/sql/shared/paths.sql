-- The shortest way along "links" from each row of "starts".
paths(origin, node, hops) USING KEY (origin, node) AS (
    SELECT DISTINCT origin, node, 0 FROM starts
    UNION
    SELECT DISTINCT p.origin, l.dst, p.hops + 1
    FROM paths p
    JOIN links l ON l.src = p.node
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.node = l.dst
)
