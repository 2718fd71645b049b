"""Jobs composed from the operators; each public job takes (spark, folder)."""
