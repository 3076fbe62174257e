"""Convert 3-D scans with traced fibres into labelled training data using Spark."""

import sys

from pyspark import cloudpickle

from voxelmill.functions.frames import Frame
from voxelmill.functions.values import Mode

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Frame", "Mode"]
