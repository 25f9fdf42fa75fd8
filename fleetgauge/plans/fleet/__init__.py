"""The nine standard fleet queries and the report that publishes them."""
