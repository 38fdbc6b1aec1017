"""Column expressions for money, dates and text, all evaluated inside the JVM."""
