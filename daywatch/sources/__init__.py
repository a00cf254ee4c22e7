"""Reading, checking and normalising event sources."""
