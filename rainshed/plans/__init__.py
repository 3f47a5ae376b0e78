"""Query execution tools: SQL scripts with audit records, scan metrics and budgets, and tuning benchmarks."""
