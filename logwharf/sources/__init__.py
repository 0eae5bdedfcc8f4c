"""Log sources: the export file share, the ATM topic and archived Parquet datasets."""
