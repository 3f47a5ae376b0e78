"""Read-only audits of each data lake layer: API calls, raw objects, staged readings and curated files."""
