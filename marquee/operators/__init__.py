"""DataFrame -> DataFrame building blocks. None of them collects data to the
driver, loops over rows or reads the clock; parameters are plain values."""
