"""End-to-end jobs: reading tables, running reports, writing report folders."""
