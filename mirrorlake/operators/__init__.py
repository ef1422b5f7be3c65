"""DataFrame transforms over the registries, the refresh log, the query log and listings."""
