"""Read raw trip files and conform them to the standard schema."""
