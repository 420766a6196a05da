"""Land raw listing pages and load listing and reference data into typed tables."""
