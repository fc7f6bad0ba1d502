WITH
-- include: people_statistics
SELECT * FROM people_statistics
