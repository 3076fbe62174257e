"""Entry point for `python -m voxelmill` and for spark-submit."""

from voxelmill.cli import main

if __name__ == "__main__":
    main()
