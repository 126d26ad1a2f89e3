"""Generic table operators that are independent of the feeds and work on any DataFrame."""
