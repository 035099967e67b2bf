WITH
-- include: classified
SELECT * FROM classified
