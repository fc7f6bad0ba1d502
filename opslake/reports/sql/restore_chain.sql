WITH
-- include: restore_steps
SELECT * FROM restore_steps
