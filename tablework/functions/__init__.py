"""Column expression helpers. All use Spark built-in functions and, by default, return null on malformed input."""
