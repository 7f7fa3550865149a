"""Bag-of-visual-words analytics for large image collections, on Spark DataFrames.

Extracts local descriptors from images, clusters them into a vocabulary of visual words, and uses that
vocabulary to search, group and label the images.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
