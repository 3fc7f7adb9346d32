"""Column expressions for cleaning and formatting scalar values. All run natively in the JVM."""
