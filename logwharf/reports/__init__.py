"""Reports on how customers use the apps, computed from the structured event table."""
