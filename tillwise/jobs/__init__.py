"""Path-based batch jobs that read a dataset or saved results and write their output."""
