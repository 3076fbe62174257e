"""Writers that create new output or append to existing output. They delete only their own hidden staging files."""
