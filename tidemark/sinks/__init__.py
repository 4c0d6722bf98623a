"""Writers: topics, archives, dimension stores, statistics tables and staged
intermediate tables."""
