"""DataFrame transformations shared by the analyses. Each takes and returns DataFrames."""
