"""Column expressions shared by the jobs, with their DuckDB SQL twins where tests need them."""
