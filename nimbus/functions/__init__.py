"""Column expressions shared by the operators (JVM-side built-ins only)."""
