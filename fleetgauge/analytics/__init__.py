"""Fleet analytics queries, implemented as DataFrame transformations."""
