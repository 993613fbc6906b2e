"""Column expressions shared by the detectors (all JVM-side, no Python UDFs)."""
