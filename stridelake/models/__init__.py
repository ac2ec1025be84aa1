"""Statistical models. All data scans run in Spark; only small, fixed-size aggregates are collected to the driver."""
