"""Writers: CSV folders, stages and target tables with atomic snapshots."""
