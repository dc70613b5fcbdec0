"""End-to-end jobs, from input paths to output directories, and multi-model experiments."""
