"""Reading and writing: export lines, staged files, CSV and warehouse tables."""
