"""Score evaluation, calibration and threshold selection.

Every operator takes score log rows, with the label ``y_true`` (1 is fraud) and the probability
``y_score``, and ``by``, one or more non-null grouping columns whose names need no quoting. All
groups are processed by the same Spark jobs, and no group has to fit in a single task.
"""
