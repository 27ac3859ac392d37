"""DataFrame transformations that do not load tables or read the system clock."""
