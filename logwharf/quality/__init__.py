"""Data quality audits that report what data arrives, what is lost in the pipeline and why."""
