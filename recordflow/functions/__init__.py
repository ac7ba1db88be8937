"""Column expressions: cleaning, hashing and time parsing, all Spark built-ins."""
