"""Load execution: control table setup, transformations, the workflow and audit logging."""
