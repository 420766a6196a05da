"""Transform catalog rows into display card fields."""
