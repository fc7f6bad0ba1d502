-- include: net_access
