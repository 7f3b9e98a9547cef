"""Gold layer: the shop's star schema, the jobs that refresh it, and the data marts built on it."""
