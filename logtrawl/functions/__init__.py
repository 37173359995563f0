"""Column expressions, the parser rules, ordering helpers and the search block kernel."""
