"""Column expressions used by every job; none of them needs a UDF."""
