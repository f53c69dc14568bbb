"""Column expressions shared by every job (JVM-side, codegen friendly)."""
