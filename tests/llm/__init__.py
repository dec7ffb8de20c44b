"""Tests for the corpus operators. All text here, including junk, insults and corrupted duplicates, is synthetic."""
