"""Column expressions. Only ``vectorized`` uses Python UDFs; the rest use Spark built-ins."""
