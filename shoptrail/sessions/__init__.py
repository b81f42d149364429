"""Session analysis: view sequences, session summaries and gap-based sessionization."""
