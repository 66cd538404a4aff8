"""Column expressions shared by the analytics (all JVM-side built-ins)."""
