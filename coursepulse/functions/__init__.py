"""Column expressions shared by batch and streaming jobs; all run JVM-side."""
