"""Column expressions built from Spark built-ins: wire formats, exact means,
band tests and routing. Nothing here runs Python per row."""
