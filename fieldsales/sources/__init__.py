"""Reading landed tables and documents, and writing report tables."""
