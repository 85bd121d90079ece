"""Report targets: append, atomic overwrite, column clearing, chunked and slice-partitioned loads."""
