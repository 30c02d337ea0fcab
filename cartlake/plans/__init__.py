"""The reports and pipelines, each a function over DataFrames."""
