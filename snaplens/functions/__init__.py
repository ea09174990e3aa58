"""Column expressions for cleaning, parsing and labelling values. All of them run in the JVM."""
