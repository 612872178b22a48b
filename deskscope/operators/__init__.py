"""DataFrame-in, DataFrame-out analyses, independent of data sources and sinks."""
