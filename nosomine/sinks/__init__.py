"""Writers for result tables and per-gene CSV lists."""
