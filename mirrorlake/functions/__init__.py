"""Column expressions (``Column -> Column``) shared by the operators; all JVM-side built-ins."""
