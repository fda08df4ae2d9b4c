"""Test suite for ledgerlens. Set TEST_DATA_DIR to the directory containing the sample tables."""
