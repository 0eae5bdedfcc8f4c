"""Storage layer: catalog tables, landing folders and the journals that let jobs resume."""
