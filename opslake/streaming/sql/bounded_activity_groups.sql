-- This holds as long as no event arrives later than the job allows.
-- include: activity_bursts
