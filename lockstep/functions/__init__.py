"""Per-row column expressions, all evaluated in the JVM."""
