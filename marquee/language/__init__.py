"""Language detection and translation into Portuguese."""
