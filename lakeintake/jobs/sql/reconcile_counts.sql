-- include: announced_counts
