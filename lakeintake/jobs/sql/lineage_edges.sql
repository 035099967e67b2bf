WITH
-- include: edges
SELECT * FROM edges
