"""Models trained on the data layers. Features are aggregated in Spark, and only fitted parameters are collected."""
