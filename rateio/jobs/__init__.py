"""End-to-end jobs that read inputs, apply operators, and write tables and files to an output directory."""
