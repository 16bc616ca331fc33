"""Column -> Column helpers (JVM-side built-ins) for JSON, markup, URLs and listing fields."""
