"""DataFrame transformations shared by batch jobs, streams and reports."""
