"""Lake layout, the three layer jobs, and full and incremental runs."""
