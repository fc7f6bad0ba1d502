-- include: activity_bursts
