"""End-to-end load plans: full, incremental, selected-table and in-place."""
