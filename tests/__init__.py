"""Library test suite. Requires `TEST_DATA_DIR`, the directory containing the sample tables."""
