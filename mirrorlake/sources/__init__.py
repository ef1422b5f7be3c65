"""Where data comes from and goes to: the lake's versioned folders, JDBC sources and named storage."""
