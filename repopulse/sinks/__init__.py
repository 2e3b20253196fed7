"""Writers: lake files, partitioned tables and their file-system housekeeping."""
