"""DataFrame transformations for planes, voxels and samples."""
