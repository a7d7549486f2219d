"""DataFrame-to-DataFrame transformations; none of them writes to a table."""
