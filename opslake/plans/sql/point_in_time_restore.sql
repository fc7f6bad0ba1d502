WITH
-- include: committed
, deciding AS (
    SELECT DISTINCT ON (people_id) * FROM committed
    WHERE committed_at <= '2025-03-12 12:00:00' ORDER BY lsn DESC
),
-- include: changed_people
SELECT * FROM current_people
