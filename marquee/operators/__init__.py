"""Generic DataFrame operators, independent of the catalogue. All tolerate heavy key skew."""
