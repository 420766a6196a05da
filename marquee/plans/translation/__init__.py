"""Language detection and translation reports for stored and fetched texts."""
