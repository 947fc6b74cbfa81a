"""End-to-end tests that run the batch job entry points on real input files and check every published dataset."""
